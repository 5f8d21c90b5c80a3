"""Queries that check for data leakage and key uniqueness violations."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.sql import union_with_source
from wardcast.operators import audits
from wardcast.plans.leakage import run_audit
from wardcast.plans.run import Run
from wardcast.plans.study import Study
from wardcast.sources.stages import new_store

READING_JOIN_KEYS = {"chartevents": "stay_id", "labevents": "hadm_id"}


def leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stage tables and run all six leakage checks before and after labelling."""
    run = Run(Study.at(spark, folder), new_store(spark, "audit"))
    run.execute(["extraction", "featurization"])
    pre_label_audit = run_audit(run.store)
    run.execute(["labelling"])
    return union_with_source(
        "phase",
        {
            "before_labels": pre_label_audit.table(spark),
            "after_labels": run_audit(run.store).table(spark),
        },
    )


def _load_aligned_readings(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    study = Study.at(spark, folder)
    return {
        table: audits.check_reading_times(
            study.sources.read(table),
            study.cohort,
            join_key,
            study.windows.observation_hours,
        )
        for table, join_key in READING_JOIN_KEYS.items()
    }


def audit_reading_window(spark: SparkSession, folder: str) -> DataFrame:
    """Run the observation window check on the raw readings to count how many would leak if left unfiltered."""
    aligned_readings = _load_aligned_readings(spark, folder)
    return union_with_source(
        "source_table",
        {
            table: audits.audit_reading_window(df)
            for table, df in aligned_readings.items()
        },
    )


def reading_violation_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten raw readings per source table that fall outside their stay's observation window."""
    aligned_readings = _load_aligned_readings(spark, folder)
    samples = {
        table: audits.sample_reading_violations(df, READING_JOIN_KEYS[table])
        for table, df in aligned_readings.items()
    }
    return union_with_source("source_table", samples)


def audit_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check which keys of the cohort, stay and reading tables are unique and therefore safe to join on."""
    study = Study.at(spark, folder)
    icustays = study.sources.read("icustays")
    checks = {
        "cohort_patient": (study.cohort, ["subject_id"]),
        "stay": (icustays, ["stay_id"]),
        "stay_patient": (icustays, ["subject_id"]),
        "stay_admission": (icustays, ["hadm_id"]),
        "chart_reading": (
            study.sources.read("chartevents"),
            ["stay_id", "itemid", "charttime"],
        ),
        "lab_reading": (
            study.sources.read("labevents"),
            ["hadm_id", "itemid", "charttime"],
        ),
    }
    return union_with_source(
        "check_name",
        {name: audits.audit_unique_key(*check) for name, check in checks.items()},
    )
