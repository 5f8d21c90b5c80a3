"""Streaming queries that process all available source data and return the resulting output table."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.clinical import COMPOSITE_LABEL
from wardcast.operators.audits import EVENT_TIME_COLUMNS
from wardcast.plans.study import Study
from wardcast.sources.scratch import new_scratch_path
from wardcast.sources.tables import SourceTables
from wardcast.streaming.labels import start_horizon_labels
from wardcast.streaming.readings import start_signal_stats, start_triage
from wardcast.streaming.risk import start_alert_counts, start_risk_scores


def stream_reading_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or quarantine incoming bedside readings and count them by signal and validation result."""
    return start_triage(
        Study.at(spark, folder), new_scratch_path(spark, "triage")
    ).drained()


def stream_signal_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the signal statistics as vitals and lab results arrive."""
    return start_signal_stats(
        Study.at(spark, folder), new_scratch_path(spark, "live-stats")
    ).drained()


def stream_horizon_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the horizon labels as infusion and procedure events arrive."""
    labels_df = start_horizon_labels(
        Study.at(spark, folder), new_scratch_path(spark, "live-labels")
    ).drained()
    return labels_df.selectExpr(
        "stay_id", "horizon_hours", *EVENT_TIME_COLUMNS, COMPOSITE_LABEL, "eligible"
    )


def stream_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each stay that has readings with the stored boosted model, rescoring as new readings arrive."""
    return start_risk_scores(
        Study.at(spark, folder), new_scratch_path(spark, "live-risk")
    ).drained()


def stream_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally count scores per model, day and risk band as they are logged."""
    return start_alert_counts(
        SourceTables(spark, folder), new_scratch_path(spark, "live-alerts")
    ).drained()
