"""A persisted table of signal statistics that merges late-arriving readings incrementally."""

from pyspark.sql import DataFrame

from wardcast.operators import readings
from wardcast.operators.readings import SIGNAL_KEY, TOTALS_SCHEMA
from wardcast.plans.study import Study
from wardcast.sources.incremental import KeyedTable
from wardcast.sources.scratch import materialize


class SignalTotalsTable:
    """Mergeable totals per stay and signal, with a count of late-arriving readings."""

    def __init__(self, study: Study, folder: str):
        self.study = study
        self.table = KeyedTable(
            study.sources.spark,
            folder,
            {**TOTALS_SCHEMA, "n_late": "bigint"},
            SIGNAL_KEY,
        )

    def merge(
        self,
        load_id: str,
        chartevents_df: DataFrame,
        labevents_df: DataFrame,
        is_late: bool = False,
    ) -> bool:
        """Merge one load of raw rows. Return False without changing the table if ``load_id`` was already applied.

        Earlier loads are not reread, and only the stays and signals in this load are rewritten.
        """
        if self.table.has_load(load_id):
            return False
        totals_df = self.study.totals(chartevents_df, labevents_df)
        updates_df = materialize(
            totals_df.selectExpr("*", f"{'value_count' if is_late else '0L'} AS n_late")
        )
        self.table.accumulate(
            updates_df, [*readings.TOTALS_MERGE_EXPRS, "sum(n_late) AS n_late"], load_id
        )
        return True

    def stats(self) -> DataFrame:
        """Return the current statistics with ``n_late`` and ``merge_action``, the effect of late loads on each row."""
        action_expr = "CASE n_late WHEN 0 THEN 'unchanged' WHEN value_count THEN 'inserted' ELSE 'updated' END"
        return readings.stats_from_totals(
            self.table.read(), "n_late", f"{action_expr} AS merge_action"
        )
