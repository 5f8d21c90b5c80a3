"""Tests that feature arrays are never broadcast via the driver, although Spark estimates them at a few bytes each."""

import pytest

from tests.support import assert_same_rows, executed_plan
from wardcast.operators.cohort import join_static_attributes
from wardcast.operators.features import join_feature_blocks, pivot_signals
from wardcast.sources.scratch import materialize


def test_pivoted_signals_join_cohort_without_broadcast(ward):
    pivoted_df = pivot_signals(materialize(ward.stats), ward.signals)
    assert "Broadcast" not in executed_plan(
        join_feature_blocks(ward.cohort, pivoted_df)
    )


def test_patients_and_admissions_are_not_broadcast_even_when_files_are_small(spark):
    ids = spark.range(50_000)
    cohort = materialize(
        ids.selectExpr(
            "id AS stay_id",
            "id AS subject_id",
            "id AS hadm_id",
            "'a' AS first_careunit",
        )
    )
    patients = materialize(
        ids.selectExpr("2 * id AS subject_id", "'F' AS gender", "id % 90 AS anchor_age")
    )
    admissions = materialize(
        ids.selectExpr("5 * id AS hadm_id", "'b' AS admission_type")
    )
    joined_df = join_static_attributes(cohort, patients, admissions)
    assert "Broadcast" not in executed_plan(joined_df)
    expected_df = cohort.where("stay_id % 10 = 0").selectExpr(
        "stay_id", "stay_id div 2 % 90 AS age"
    )
    assert_same_rows(joined_df.select("stay_id", "age"), expected_df)
