"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from tests.support import get_data_folder
from wardcast.queries import explanations, features, labels, scores


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query, scale_factor="sf0.001"):
        query(spark, get_data_folder(scale_factor)).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_operators(plan, name):
    """Return the description of each operator with the given name in a formatted plan."""
    return re.findall(
        rf"^\(\d+\) {name}\b.*?\n\n", plan + "\n\n", re.MULTILINE | re.DOTALL
    )


def test_readings_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = (
        scan
        for scan in find_operators(plan_of(features.signal_stats), "Scan")
        if "chartevents" in scan
    )
    assert "In(itemid" in scan and "IsNotNull(valuenum)" in scan
    assert "remark" not in scan and "storetime" not in scan


@pytest.mark.usefixtures("no_broadcast")
def test_large_cohort_uses_salted_join_and_partial_aggregation(plan_of):
    plan = plan_of(features.signal_stats, "sf0.01")
    assert not find_operators(plan, "BroadcastExchange")
    assert any("_slice" in join for join in find_operators(plan, "SortMergeJoin"))
    assert "partial_max_by(valuenum" in plan


def test_latest_reading_uses_hash_aggregate_without_sort(plan_of):
    plan = plan_of(features.signal_stats)
    assert not find_operators(plan, "SortAggregate") and not find_operators(
        plan, "Sort"
    )
    assert any(
        "partial_max_by" in aggregate
        for aggregate in find_operators(plan, "HashAggregate")
    )


def test_first_stays_are_selected_before_shuffle(plan_of):
    assert any(
        "Partial" in limit
        for limit in find_operators(
            plan_of(features.first_stay_cohort), "WindowGroupLimit"
        )
    )


def test_all_horizons_share_one_scan_of_each_outcome_table(plan_of):
    scans = find_operators(plan_of(labels.label_summary), "Scan")
    for table in ("inputevents", "procedureevents", "admissions"):
        assert sum(table in scan for scan in scans) == 1


@pytest.mark.parametrize(
    "query", [scores.risk_monitor, scores.exact_roc_auc, labels.split_summary]
)
def test_windows_use_buckets_instead_of_whole_groups(plan_of, query):
    windows = find_operators(plan_of(query), "Window")
    assert windows and all("_bucket" in window for window in windows)


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [
        (explanations.linear_scores, 0),
        (explanations.feature_display, 0),
        (explanations.tree_scores, 1),
        (explanations.risk_drivers, 1),
    ],
)
def test_only_tree_queries_run_a_python_udf_and_only_once(plan_of, query, python_steps):
    plan = plan_of(query)
    assert len(find_operators(plan, "ArrowEvalPython")) == python_steps
    assert sum("chartevents" in scan for scan in find_operators(plan, "Scan")) == 1
    assert not re.search(
        "BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin", plan
    )


@pytest.mark.usefixtures("no_broadcast")
def test_hourly_replay_does_not_shuffle_totals_or_features(spark, ward_folder, capsys):
    explanations.hourly_risk_replay(spark, ward_folder).explain("formatted")
    hourly_exchanges = [
        exchange
        for exchange in find_operators(capsys.readouterr().out, "Exchange")
        if "as_of_hour" in exchange
    ]
    assert hourly_exchanges and not any(
        re.search("feature_name|buf#|predictors", exchange)
        for exchange in hourly_exchanges
    )
