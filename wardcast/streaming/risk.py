"""Streaming risk jobs: score stays as readings arrive, and count alerts as scores arrive."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from wardcast.models.scoring import score
from wardcast.operators.features import (
    PREDICTORS,
    build_feature_matrix,
    get_predictor_names,
)
from wardcast.operators.imputation import COUNT, build_model_inputs
from wardcast.operators.monitor import aggregate_risk_bands, with_risk_category
from wardcast.operators.readings import Signal, get_signal_names, stats_from_totals
from wardcast.plans.study import Study
from wardcast.settings import RiskBands
from wardcast.sources.files import join_path, read_json_record, write_record
from wardcast.sources.incremental import KeyedTable, compute_fingerprint
from wardcast.sources.tables import SourceTables
from wardcast.streaming.live import (
    LiveTable,
    Pace,
    start_foreach_batch,
    record_or_validate_settings,
)
from wardcast.streaming.readings import LiveTotals, get_reading_settings

RISK_LIST_SCHEMA = {
    "stay_id": "bigint",
    "n_readings": "bigint",
    "probability": "double",
    "risk_category": "string",
}
DAILY_KEY = ("score_date", "model_name", "horizon_hours")
SCORING_VERSION_FILE = "_scored_with.json"


def _with_reading_count(features_df: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    predictor_names = get_predictor_names(features_df)
    count_exprs = (
        f"coalesce({PREDICTORS}[{predictor_names.index(signal + COUNT)}], 0)"
        for signal in get_signal_names(signals)
    )
    return features_df.selectExpr(
        "*", f"bigint({' + '.join(count_exprs)}) AS n_readings"
    )


def _scoring_version(
    study: Study, demographics_index: KeyedTable, bands: RiskBands
) -> dict:
    """Return a version record of everything the risk list depends on other than the readings."""
    return {
        "trees": compute_fingerprint(
            study.sources.read("model_trees").where("model_name = 'boosted'")
        ),
        "inputs": compute_fingerprint(study.sources.read("model_features")),
        "demographics": demographics_index.layout().copy_of,
        "bands": asdict(bands),
    }


def start_risk_scores(
    study: Study, folder: str, pace: Pace = Pace(), bands: RiskBands = RiskBands()
) -> LiveTable:
    """Maintain a risk list using the stored boosted model. Each micro-batch rescores only the affected stays.

    If the model, bands or demographics have changed on restart, every cohort stay is first rescored from its stored
    totals, so a new model can be deployed without reprocessing any readings.
    """
    spark = study.sources.spark
    model = study.boosted_model.on_used_features()
    record_or_validate_settings(spark, folder, **get_reading_settings(study))
    demographics_index = KeyedTable.index_of(
        study.demographics, join_path(folder, "demographics"), "stay_id"
    )
    totals = LiveTotals(study, folder)
    risk_table = KeyedTable(
        spark, join_path(folder, "risk_list"), RISK_LIST_SCHEMA, ["stay_id"]
    )

    def score_stays(totals_df: DataFrame, stays_df: DataFrame) -> DataFrame:
        features_df = build_feature_matrix(
            None,
            stats_from_totals(totals_df),
            stays_df,
            study.signals,
            model.inputs.levels(),
        )
        inputs_df = build_model_inputs(
            _with_reading_count(features_df, study.signals),
            model.inputs,
            ("stay_id", "n_readings"),
        )
        return with_risk_category(score(inputs_df, model.predictor), bands)

    def rescore_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_totals_df = totals.add(batch_df, load_id)
        risk_table.upsert(
            score_stays(
                totals.table.lookup(batch_totals_df),
                demographics_index.lookup(batch_totals_df),
            ),
            load_id,
        )

    version_path = join_path(folder, SCORING_VERSION_FILE)
    version = _scoring_version(study, demographics_index, bands)
    if read_json_record(spark, version_path) != version:
        # Clear the version until rescoring completes, so that an interruption forces a full rescore on restart.
        write_record(spark, version_path, {})
        if risk_table.layout().layers:
            stored_totals_df = totals.table.read()
            risk_table.overwrite(
                score_stays(
                    stored_totals_df,
                    demographics_index.read().join(
                        stored_totals_df, "stay_id", "left_semi"
                    ),
                )
            )
        write_record(spark, version_path, version)

    return LiveTable(
        start_foreach_batch(totals.stream(pace), folder, pace, rescore_batch),
        risk_table.read,
    )


def start_alert_counts(
    sources: SourceTables,
    folder: str,
    pace: Pace = Pace(),
    bands: RiskBands = RiskBands(),
) -> LiveTable:
    """Maintain daily counts of logged scores by risk band. Late-arriving scores count toward their event date."""
    record_or_validate_settings(sources.spark, folder, bands=bands)
    scores_df = sources.stream("risk_scores", pace.files_per_batch).selectExpr(
        "*", "CAST(scored_at AS DATE) AS score_date"
    )
    counts_df = aggregate_risk_bands(scores_df, DAILY_KEY, bands)
    counts_table = KeyedTable(
        sources.spark,
        join_path(folder, "daily_counts"),
        dict(counts_df.dtypes),
        DAILY_KEY,
    )
    return LiveTable(
        start_foreach_batch(counts_df, folder, pace, counts_table.upsert),
        counts_table.read,
    )
