"""Queries for the cohort and the features derived from the first six hours of each stay."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.clinical import CATEGORICAL_COLUMNS
from wardcast.operators import cohort, features, readings, trends
from wardcast.plans.extraction import run_extraction
from wardcast.plans.run import Run
from wardcast.plans.study import Study
from wardcast.sources.stages import new_store
from wardcast.sources.tables import SourceTables


def first_stay_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's first ICU stay, if it lasted at least twelve hours."""
    return cohort.build_first_stay_cohort(SourceTables(spark, folder).read("icustays"))


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the patients excluded from the cohort by reason, for a study flow diagram."""
    return cohort.summarize_cohort_attrition(
        SourceTables(spark, folder).read("icustays")
    )


def cohort_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gender, age, care unit and admission type for each cohort stay."""
    return Study.at(spark, folder).demographics


def window_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vital sign readings available to a model: known signals from hours 0 to 6 of a cohort stay."""
    return Study.at(spark, folder).vitals()


def window_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lab results in the observation window, joined to stays by admission."""
    return Study.at(spark, folder).labs()


def implausible_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each signal's implausible readings in the observation window, which are excluded from the features."""
    study = Study.at(spark, folder)
    return readings.count_implausible(study.early_readings, study.signals)


def signal_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, min, max, count and latest value of each stay's plausible readings in the observation window."""
    return Study.at(spark, folder).stats


def signal_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the variability, trend and measurement coverage of each stay's signals over the first six hours."""
    study = Study.at(spark, folder)
    return trends.compute_signal_trends(
        study.timed_readings(), study.windows.observation_hours
    )


def one_hot_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return a 0/1 indicator per stay for every care unit and admission type in the cohort."""
    study = Study.at(spark, folder)
    encoded = features.one_hot_encode(
        features.join_feature_blocks(study.cohort, study.demographics), study.levels
    )
    indicators = features.unpivot_predictors(encoded, ["stay_id"])
    return indicators.selectExpr(
        "stay_id", "feature", "CAST(feature_value AS BIGINT) AS indicator"
    )


def extraction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four validated extracts and report the size and time range of each."""
    return run_extraction(Study.at(spark, folder), new_store(spark, "extraction"))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Run extraction, write the feature matrix, and return its predictors in long format, excluding one-hot indicators."""
    matrix = Run(Study.at(spark, folder), new_store(spark, "features")).execute(
        ["extraction", "featurization"]
    )
    indicator_cols = [
        column for column in matrix.columns if column.startswith(CATEGORICAL_COLUMNS)
    ]
    return features.unpivot_predictors(
        features.pack_predictors(matrix.drop(*indicator_cols)),
        ["stay_id", "subject_id"],
    )
