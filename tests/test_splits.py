"""Tests that splits, folds, samples and display IDs are exactly sized, randomly assigned and reproducible."""

from collections import Counter

import numpy as np
import pytest

from tests.support import collect_sorted
from wardcast.errors import LeakageError
from wardcast.models.learning import assign_splits
from wardcast.operators import splits
from wardcast.queries import explanations, labels


def stays(spark, n_rows, n_positive):
    return spark.range(n_rows).selectExpr(
        "id AS stay_id", "id AS subject_id", f"bigint(id < {n_positive}) AS label"
    )


@pytest.mark.parametrize(
    ("n", "positives", "held_out", "held_out_positives"),
    [
        (46_982, 16_156, 9_397, 3_231),
        (33_891, 17_582, 6_779, 3_517),
        (4, 2, 1, 1),
        (6, 0, 2, 0),
        (1, 1, 1, 1),
    ],
)
def test_split_sizes_are_exact(spark, n, positives, held_out, held_out_positives):
    summary_df = splits.summarize_split(
        splits.stratified_split(stays(spark, n, positives), "label"), "label"
    )
    assert collect_sorted(summary_df, "split", "n_rows", "n_positive") == [
        ("all", n, positives),
        ("test", held_out, held_out_positives),
        ("train", n - held_out, positives - held_out_positives),
    ]


def test_split_depends_on_seed_not_id_order_or_partitioning(spark):
    def get_test_ids(df, seed):
        split_df = splits.stratified_split(df, "label", seed=seed)
        return {row.stay_id for row in split_df.where("split = 'test'").collect()}

    stays_df = stays(spark, 5_000, 0)
    test_ids = get_test_ids(stays_df, 42)
    other_seed_ids = get_test_ids(stays_df, 43)
    assert test_ids == get_test_ids(stays_df.repartition(3), 42)
    assert (
        len(other_seed_ids) == len(test_ids)
        and 150 < len(test_ids & other_seed_ids) < 250
    )
    assert abs(np.mean(list(test_ids)) - 2_500) < 150


def test_patient_in_both_train_and_test_raises_leakage_error(spark):
    with pytest.raises(LeakageError, match="both train and test"):
        assign_splits(
            stays(spark, 20, 5).selectExpr("stay_id", "1L AS subject_id", "label"),
            "label",
        )


def test_folds_are_balanced_and_independent(spark, hospital_folder):
    rows = labels.stratified_folds(spark, hospital_folder).collect()
    expected_split = collect_sorted(
        labels.stratified_split(spark, hospital_folder), "stay_id", "split"
    )
    assert sorted((row.stay_id, row.split) for row in rows) == expected_split
    assert {
        (row.tuning_fold, row.calibration_fold) for row in rows if row.split == "test"
    } == {(None, None)}
    train_rows = [row for row in rows if row.split == "train"]
    for column, n_folds in (("tuning_fold", 5), ("calibration_fold", 3)):
        for classes in ({0}, {1}, {0, 1}):
            fold_sizes = Counter(
                row[column]
                for row in train_rows
                if row.deteriorated_composite in classes
            )
            assert (
                set(fold_sizes) == set(range(n_folds))
                and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
            )
    pair_counts = Counter((row.tuning_fold, row.calibration_fold) for row in train_rows)
    assert len(pair_counts) == 15 and min(pair_counts.values()) > len(train_rows) / 30


def test_sample_is_exactly_sized_and_independent_of_partitioning(spark):
    stays_df = stays(spark, 5_000, 0).select("stay_id")
    marked_rows = collect_sorted(splits.mark_sample(stays_df))
    assert sum(sampled for _, sampled in marked_rows) == 2_000
    assert marked_rows == collect_sorted(splits.mark_sample(stays_df.repartition(3)))


def test_small_cohort_is_fully_sampled(spark, ward_folder):
    assert (
        collect_sorted(explanations.explanation_sample(spark, ward_folder), "sampled")
        == [(True,)] * 7
    )


def test_display_ids_are_contiguous_untruncated_and_uncorrelated_with_keys(spark):
    ids = splits.assign_display_ids(stays(spark, 100_001, 0)).toArrow()
    numbers = [
        int(display_id.removeprefix("ICU-"))
        for display_id in ids["display_id"].to_pylist()
    ]
    assert set(ids["display_id"].to_pylist()) == {
        f"ICU-{number:05d}" for number in range(1, 100_002)
    }
    assert abs(np.corrcoef(numbers, ids["stay_id"].to_numpy())[0, 1]) < 0.02


def test_display_ids_are_stable_unless_secret_changes(spark):
    stays_df = stays(spark, 50, 0)
    default_ids = collect_sorted(splits.assign_display_ids(stays_df))
    assert default_ids == collect_sorted(
        splits.assign_display_ids(stays_df.repartition(3))
    )
    # Dummy secret for testing only.
    assert default_ids != collect_sorted(
        splits.assign_display_ids(stays_df, secret="made-up")
    )
