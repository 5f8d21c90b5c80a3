"""Cohort selection: each patient's first stay, subject to a minimum length of stay."""

from pyspark.sql import DataFrame

from wardcast.functions.sql import summarize
from wardcast.functions.time import whole_hours_between


def select_first_episode(
    episodes: DataFrame,
    entity_column: str = "subject_id",
    start_column: str = "intime",
    key: str = "stay_id",
) -> DataFrame:
    """Return each entity's earliest episode. Null start times sort first; ties are broken by the lowest key.

    Spark keeps only the top-ranked row per entity before the shuffle, so a patient with many stays causes no skew.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {entity_column} ORDER BY {start_column} NULLS FIRST, {key}) AS _nth"
    return episodes.selectExpr("*", row_number_expr).where("_nth = 1").drop("_nth")


def filter_min_duration(
    episodes: DataFrame,
    min_hours: int,
    start_column: str = "intime",
    end_column: str = "outtime",
) -> DataFrame:
    """Add ``los_hours``, the length of stay in whole hours, and keep episodes lasting at least ``min_hours``."""
    return episodes.selectExpr(
        "*", f"{whole_hours_between(start_column, end_column)} AS los_hours"
    ).where(f"los_hours >= {min_hours}")


def build_first_stay_cohort(icustays: DataFrame, min_hours: int = 12) -> DataFrame:
    """Return each patient's first stay if it lasted at least ``min_hours``.

    The first stay is selected before filtering on duration. A later stay never replaces a short first one, because
    readmitted patients are a different population.
    """
    stays = icustays.selectExpr(
        "subject_id", "hadm_id", "stay_id", "first_careunit", "intime", "outtime"
    )
    return filter_min_duration(select_first_episode(stays), min_hours)


def summarize_cohort_attrition(icustays: DataFrame, min_hours: int = 12) -> DataFrame:
    """Count patients by the inclusion status of their first stay: 'included' or the exclusion reason."""
    status_expr = f"""CASE
        WHEN intime IS NULL OR outtime IS NULL THEN 'unknown_time'
        WHEN outtime < intime THEN 'ends_before_start'
        WHEN {whole_hours_between("intime", "outtime")} < {min_hours} THEN 'too_short'
        ELSE 'included' END AS fate"""
    counts = summarize(
        select_first_episode(icustays).selectExpr(status_expr),
        ["fate"],
        "count(*) AS n_patients",
    )
    return counts.selectExpr(
        "*", "n_patients / sum(n_patients) OVER () AS patient_share"
    )


def join_static_attributes(
    cohort: DataFrame, patients: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Return gender, age, care unit and admission type for stays with a matching patient and admission.

    All three tables grow with the patient count, so sort-merge joins are forced. Otherwise Spark would choose a
    broadcast join from the compressed file sizes and build a hash table over twenty times that size on the driver.
    """
    demographics = patients.selectExpr("subject_id", "gender", "anchor_age AS age")
    with_patient = cohort.join(demographics.hint("merge"), "subject_id")
    with_admission = with_patient.join(
        admissions.selectExpr("hadm_id", "admission_type").hint("merge"), "hadm_id"
    )
    return with_admission.selectExpr(
        "stay_id", "subject_id", "first_careunit", "gender", "age", "admission_type"
    )
