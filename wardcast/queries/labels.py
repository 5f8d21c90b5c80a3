"""Queries for outcome events, labels, eligibility and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.clinical import COMPOSITE_LABEL
from wardcast.models.calibrated import CALIBRATION_FOLD
from wardcast.models.learning import assign_splits
from wardcast.models.search import TUNING_FOLD
from wardcast.operators import intensity, labels, splits
from wardcast.plans.labelling import run_labelling
from wardcast.plans.study import Study
from wardcast.settings import CALIBRATION_FOLDS, TUNING_FOLDS
from wardcast.sources.scratch import materialize
from wardcast.sources.stages import new_store


def outcome_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's deaths, vasopressor starts and ventilation starts, regardless of prediction window."""
    return Study.at(spark, folder).outcome_events


def horizon_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each stay's outcome labels and eligibility at the 24, 36 and 48 hour horizons."""
    return run_labelling(Study.at(spark, folder), new_store(spark, "labels"))


def label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count eligible, censored and positive stays per horizon."""
    return labels.summarize_labels(Study.at(spark, folder).label_table)


def eligibility_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count stays by their combination of label statuses across the three horizons."""
    study = Study.at(spark, folder)
    return labels.count_eligibility_patterns(study.label_table, study.windows.horizons)


def monitoring_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each signal's measurement frequency between stays with and without deterioration."""
    study = Study.at(spark, folder)
    return intensity.compute_monitoring_intensity(
        study.eligible, study.stats, study.signals, COMPOSITE_LABEL
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eligible stays with a stratified random 20% assigned to the 'test' split."""
    return assign_splits(Study.at(spark, folder).eligible, COMPOSITE_LABEL)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the split with each training stay assigned to one of five tuning and three calibration folds."""
    fold_counts = {TUNING_FOLD: TUNING_FOLDS, CALIBRATION_FOLD: CALIBRATION_FOLDS}
    return assign_splits(
        Study.at(spark, folder).eligible, COMPOSITE_LABEL, fold_counts
    ).drop("subject_id")


def _load_eligible_labels(spark: SparkSession, folder: str) -> DataFrame:
    eligible_df = Study.at(spark, folder).label_table.where("eligible = 1")
    return materialize(
        eligible_df.selectExpr(
            "stay_id", "subject_id", "horizon_hours", COMPOSITE_LABEL
        )
    )


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Split each horizon's eligible stays and count the stays, patients and positives per split."""
    split_df = splits.stratified_split(
        _load_eligible_labels(spark, folder), COMPOSITE_LABEL, ["horizon_hours"]
    )
    return splits.summarize_split(split_df, COMPOSITE_LABEL, ["horizon_hours"])


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute balanced class weights for each eligible stay and horizon."""
    return splits.class_weights(
        _load_eligible_labels(spark, folder).drop("subject_id"),
        COMPOSITE_LABEL,
        ["horizon_hours"],
    )
