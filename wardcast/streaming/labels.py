"""Streaming job that updates outcome labels as infusion and procedure events arrive."""

from pyspark.sql import DataFrame

from wardcast.operators.labels import (
    TREATMENTS,
    find_first_treatments,
    label_stays,
    extract_treatment_events,
    with_deathtime,
)
from wardcast.plans.study import Study
from wardcast.sources.files import join_path
from wardcast.sources.incremental import KeyedTable
from wardcast.sources.schemas import TIMESTAMP_TYPE
from wardcast.sources.scratch import materialize
from wardcast.streaming.live import (
    LiveTable,
    Pace,
    start_foreach_batch,
    record_or_validate_settings,
)

LABEL_KEY = ("stay_id", "horizon_hours")
FIRST_TREATMENT_COLUMNS = [f"first_{name}" for name in TREATMENTS]


def start_horizon_labels(study: Study, folder: str, pace: Pace = Pace()) -> LiveTable:
    """Initialize each stay's labels from death time and follow-up alone, then update them as treatments arrive.

    The earliest treatment times are stored per stay, so a late-arriving row with an earlier start takes precedence.
    """
    spark = study.sources.spark
    windows = study.windows
    record_or_validate_settings(spark, folder, windows=windows, patterns=study.patterns)
    stays_index = KeyedTable.index_of(
        with_deathtime(study.cohort, study.admissions),
        join_path(folder, "stays"),
        "stay_id",
    )
    untreated_df = stays_index.read().selectExpr(
        "*",
        *(
            f"CAST(NULL AS {TIMESTAMP_TYPE}) AS {name}"
            for name in FIRST_TREATMENT_COLUMNS
        ),
    )
    initial_labels_df = label_stays(untreated_df, windows)
    labels_table = KeyedTable(
        spark, join_path(folder, "labels"), dict(initial_labels_df.dtypes), LABEL_KEY
    )
    labels_table.upsert(initial_labels_df, "initial")
    schema = {
        "stay_id": "bigint",
        **dict.fromkeys(FIRST_TREATMENT_COLUMNS, TIMESTAMP_TYPE),
    }
    first_treatments_table = KeyedTable(
        spark, join_path(folder, "first_treatments"), schema, ["stay_id"]
    )

    def update_labels(treatments_df: DataFrame, load_id: str) -> None:
        affected_stays_df = materialize(stays_index.lookup(treatments_df))
        first_treatments_df = materialize(
            find_first_treatments(treatments_df, affected_stays_df, windows)
        )
        first_treatments_table.accumulate(
            first_treatments_df,
            [f"min({name}) AS {name}" for name in FIRST_TREATMENT_COLUMNS],
            load_id,
        )
        labels_table.upsert(
            label_stays(
                affected_stays_df.join(
                    first_treatments_table.lookup(first_treatments_df), "stay_id"
                ),
                windows,
            ),
            load_id,
        )

    streams = (
        study.sources.stream(table, pace.files_per_batch)
        for table in ("inputevents", "procedureevents")
    )
    treatment_stream = extract_treatment_events(
        *streams, study.sources.read("d_items"), study.patterns
    )
    return LiveTable(
        start_foreach_batch(treatment_stream, folder, pace, update_labels),
        labels_table.read,
    )
