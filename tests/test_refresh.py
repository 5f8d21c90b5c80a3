"""Tests for incremental loads of the stored cohort tables and the bucketing used to join features to labels."""

import shutil
from dataclasses import replace

import pytest

from tests.support import assert_same_rows, at, collect_sorted, write_tables
from tests.ward import make_ward_tables
from wardcast.errors import WindowMismatchError
from wardcast.operators.features import get_predictor_names, unpack_predictors
from wardcast.plans import refresh
from wardcast.plans.refresh import (
    CohortTables,
    diff_cohorts,
    load_cohort,
    refresh_cohort,
)
from wardcast.plans.study import Study
from wardcast.settings import Windows
from wardcast.sources import buckets
from wardcast.sources.stages import StageStore

# Late-arriving stays that supersede stays 12, 22 and 52, rank behind an ineligible stay, and add a new patient.
LATE_STAYS_FILTER = "stay_id IN (11, 21, 51, 82, 31)"


@pytest.fixture(scope="module")
def stays(ward):
    return ward.sources.read("icustays")


@pytest.fixture(scope="module")
def first_load(spark, ward, stays, tmp_path_factory):
    store = StageStore(spark, str(tmp_path_factory.mktemp("first_load")))
    load_cohort(store, stays.where(f"NOT {LATE_STAYS_FILTER}"), ward)
    return store.folder


@pytest.fixture
def loaded(store, first_load):
    shutil.copytree(first_load, store.folder)
    return store


def assert_tables_match_study(tables, study):
    assert_same_rows(tables.cohort, study.cohort)
    assert_same_rows(
        unpack_predictors(tables.matrix), unpack_predictors(study.matrix(study.levels))
    )
    assert_same_rows(tables.labels, study.label_table)


def test_incremental_refresh_matches_full_load_and_is_idempotent(ward, stays, loaded):
    before = CohortTables.open(loaded, ward)
    after = refresh_cohort(loaded, stays.where(LATE_STAYS_FILTER), ward)
    assert_tables_match_study(after, ward)
    assert set(get_predictor_names(before.matrix)) - set(
        get_predictor_names(after.matrix)
    ) == {"first_careunit_Twin"}
    changes = collect_sorted(
        diff_cohorts(before, after, 24).where("change != 'kept'"),
        "change",
        "stay_id",
        "n_readings",
    )
    added = [(11, 6), (31, 0), (51, 1)]
    removed = [(12, None), (22, None), (52, None)]
    assert changes == [("added", *stay) for stay in added] + [
        ("removed", *stay) for stay in removed
    ]

    published_version = loaded.current(refresh.FOLDER)
    refresh_cohort(loaded, stays, ward)
    assert loaded.current(refresh.FOLDER) == published_version


def test_refresh_recomputes_only_corrected_stay(spark, ward, loaded, tmp_path):
    corrected_tables = {
        **make_ward_tables(),
        "icustays": [(41, 4, 410, "Burns ", at(0), at(70))],
        "chartevents": [],
    }
    study = Study.at(spark, write_tables(tmp_path / "in", **corrected_tables))
    before = CohortTables.open(loaded, ward)
    after = refresh_cohort(loaded, study.sources.read("icustays"), study)
    changes_df = diff_cohorts(before, after, 48).where("stay_id IN (12, 41)")
    assert collect_sorted(
        changes_df, "stay_id", "change", "n_readings", "eligible"
    ) == [(12, "kept", 1, 1), (41, "kept", 0, 1)]


def test_interrupted_refresh_preserves_previous_tables(
    ward, stays, loaded, monkeypatch
):
    def simulate_crash(_):
        raise SystemExit

    monkeypatch.setattr(refresh, "require_label_window", simulate_crash)
    with pytest.raises(SystemExit):
        refresh_cohort(loaded, stays.where(LATE_STAYS_FILTER), ward)
    tables = CohortTables.open(loaded, ward)
    for df in (tables.cohort, tables.matrix, tables.labels.where("horizon_hours = 24")):
        assert collect_sorted(df.where("stay_id < 100"), "stay_id") == [
            (12,),
            (22,),
            (41,),
            (52,),
            (61,),
            (71,),
        ]


def test_refresh_rejects_mismatched_study_windows(ward, stays, loaded):
    with pytest.raises(WindowMismatchError):
        refresh_cohort(loaded, stays, replace(ward, windows=Windows(min_stay_hours=24)))


def test_bucket_count_doubles_with_cohort_size():
    cohort_sizes = (0, 250_000, 250_001, 10**6 + 1, 10**12)
    assert [buckets.BucketSpec.for_keys("stay_id", n).number for n in cohort_sizes] == [
        1,
        1,
        2,
        8,
        65_536,
    ]
