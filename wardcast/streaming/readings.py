"""Streaming jobs that validate incoming readings and update signal statistics incrementally."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.sql import summarize
from wardcast.operators import readings
from wardcast.operators.readings import TOTALS_MERGE_EXPRS, SIGNAL_KEY, TOTALS_SCHEMA
from wardcast.plans.study import Study
from wardcast.session import run_concurrently
from wardcast.sources.files import join_path
from wardcast.sources.incremental import AppendTable, KeyedTable
from wardcast.sources.schemas import get_required_schema
from wardcast.sources.scratch import cached, materialize
from wardcast.streaming.live import (
    LiveTable,
    Pace,
    start_foreach_batch,
    record_or_validate_settings,
)

TRIAGE_KEY = ("feature_name", "verdict")
TRIAGE_TABLES = {"accepted": "accepted", "implausible": "quarantine"}


def get_reading_settings(study: Study) -> dict:
    """Return the settings that determine which readings are included, for ``record_or_validate_settings``."""
    return {
        "observation_hours": study.windows.observation_hours,
        "signals": sorted(study.signals),
    }


def get_triage_table(spark: SparkSession, folder: str, verdict: str) -> AppendTable:
    """Return the triage output table for the 'accepted' or 'implausible' verdict."""
    schema = {**get_required_schema("chartevents"), "feature_name": "string"}
    return AppendTable(spark, join_path(folder, TRIAGE_TABLES[verdict]), schema)


def start_triage(study: Study, folder: str, pace: Pace = Pace()) -> LiveTable:
    """Store valid bedside readings from the observation window, quarantine implausible ones, and count rows per verdict."""
    spark = study.sources.spark
    record_or_validate_settings(spark, folder, **get_reading_settings(study))
    tables_by_verdict = {
        verdict: get_triage_table(spark, folder, verdict) for verdict in TRIAGE_TABLES
    }
    counts_table = AppendTable(
        spark,
        join_path(folder, "tallies"),
        {**dict.fromkeys(TRIAGE_KEY, "string"), "n_rows": "bigint"},
    )
    cohort_index = KeyedTable.index_of(
        study.cohort, join_path(folder, "cohort_by_stay"), "stay_id"
    )

    def triage_batch(batch_df: DataFrame, load_id: str) -> None:
        stays_df = materialize(cohort_index.lookup(batch_df))
        with cached(
            readings.triage(
                batch_df, stays_df, study.signals, study.windows.observation_hours
            )
        ) as triaged_df:
            for verdict, table in tables_by_verdict.items():
                table.append(triaged_df.where(f"verdict = '{verdict}'"), load_id)
            counts_table.append(
                summarize(triaged_df, TRIAGE_KEY, "count(*) AS n_rows"), load_id
            )

    query = start_foreach_batch(
        study.sources.stream("chartevents", pace.files_per_batch),
        folder,
        pace,
        triage_batch,
    )
    return LiveTable(
        query,
        lambda: summarize(counts_table.read(), TRIAGE_KEY, "sum(n_rows) AS n_rows"),
    )


class LiveTotals:
    """Stored running totals per stay and signal, updated from a stream of readings."""

    def __init__(self, study: Study, folder: str):
        self.study = study
        spark = study.sources.spark
        cohort_df = study.cohort
        self.table = KeyedTable(
            spark, join_path(folder, "signal_totals"), TOTALS_SCHEMA, SIGNAL_KEY
        )
        self._by_stay, self._by_admission = run_concurrently(
            spark,
            lambda: KeyedTable.index_of(
                cohort_df, join_path(folder, "cohort_by_stay"), "stay_id"
            ),
            lambda: KeyedTable.index_of(
                cohort_df,
                join_path(folder, "cohort_by_admission"),
                "hadm_id",
                "stay_id",
            ),
        )

    def stream(self, pace: Pace) -> DataFrame:
        """Union vitals and lab results for the configured signals into one stream, with an ``is_lab`` flag."""
        vitals_df, labs_df = (
            self.study.sources.stream(name, pace.files_per_batch)
            for name in ("chartevents", "labevents")
        )
        vitals_df = vitals_df.selectExpr("*", "false AS is_lab")
        labs_df = labs_df.selectExpr("*", "true AS is_lab")
        readings_df = vitals_df.unionByName(labs_df, allowMissingColumns=True)
        return readings.select_signals(
            readings_df, [signal.itemid for signal in self.study.signals]
        )

    def add(self, batch_df: DataFrame, load_id: str) -> DataFrame:
        """Merge a batch idempotently and return the totals for that batch. Only the stays in the batch are joined."""
        signals = self.study.signals
        observation_hours = self.study.windows.observation_hours
        vitals_df = batch_df.where("NOT is_lab").drop("hadm_id")
        labs_df = batch_df.where("is_lab").drop("stay_id")
        windowed_dfs = run_concurrently(
            batch_df.sparkSession,
            lambda: readings.window_vitals(
                vitals_df,
                materialize(self._by_stay.lookup(vitals_df)),
                signals,
                observation_hours,
            ),
            lambda: readings.window_labs(
                labs_df,
                materialize(self._by_admission.lookup(labs_df)),
                signals,
                observation_hours,
            ),
        )
        batch_totals_df = materialize(
            readings.signal_totals(readings.union_readings(*windowed_dfs), signals)
        )
        self.table.accumulate(batch_totals_df, TOTALS_MERGE_EXPRS, load_id)
        return batch_totals_df


def start_signal_stats(study: Study, folder: str, pace: Pace = Pace()) -> LiveTable:
    """Incrementally update each stay's signal statistics over the observation window."""
    record_or_validate_settings(
        study.sources.spark, folder, **get_reading_settings(study)
    )
    totals = LiveTotals(study, folder)
    query = start_foreach_batch(totals.stream(pace), folder, pace, totals.add)
    return LiveTable(query, lambda: readings.stats_from_totals(totals.table.read()))
