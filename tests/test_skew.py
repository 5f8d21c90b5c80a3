"""Tests for the skew-handling operators that distribute hot keys and large groups across tasks."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import assert_same_rows, executed_plan, frame, collect_sorted
from wardcast.operators import joins
from wardcast.operators.audits import check_reading_times
from wardcast.operators.joins import (
    estimate_salt_counts,
    skew_aware_join,
    salt_count_expr,
)
from wardcast.operators.ordering import (
    bucket_index_expr,
    exact_medians,
    build_random_order,
    with_running_totals,
    build_value_order,
    with_rank,
)
from wardcast.sources.sizes import fits_broadcast


def max_partition_share(df, key):
    counts = [row["count"] for row in df.groupBy(key).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_distributes_identical_hot_key_rows_and_matches_plain_join(
    spark, configured, how
):
    skewed_key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id > 9 THEN id END AS key"
    facts_df = spark.range(0, 60_000, numPartitions=40).selectExpr(skewed_key_expr)
    lookup_df = spark.range(0, 50_000, 7).selectExpr("id AS key", "-id AS payload")
    assert not fits_broadcast(lookup_df)
    with configured("spark.sql.adaptive.enabled", "false"):
        joined_df = skew_aware_join(facts_df, lookup_df, "key", how)
        assert (
            max_partition_share(
                facts_df.join(lookup_df, "key", how), spark_partition_id()
            )
            > 0.5
        )
        assert max_partition_share(joined_df, spark_partition_id()) < 0.35
        assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))


def test_all_hot_keys_are_salted_with_many_shuffle_partitions(spark, configured):
    facts_df = spark.range(0, 9_000_000, numPartitions=2).selectExpr(
        "IF(id < 3000000, -1, id % 1500) AS key"
    )
    with configured("spark.sql.shuffle.partitions", "8000"):
        salt_counts = estimate_salt_counts(facts_df, "key")
    assert set(salt_counts) == set(range(-1, 1_500)) and salt_counts[-1] > 5_000
    salt_counts_df = spark.range(-2, 1_502).selectExpr(
        "id", salt_count_expr("id", salt_counts)
    )
    assert collect_sorted(salt_counts_df) == [
        (key, salt_counts.get(key, 1)) for key in range(-2, 1_502)
    ]


def test_fits_broadcast_checks_actual_size(spark):
    large_df = spark.range(2_000_000)
    assert fits_broadcast(spark.range(1_000)) and fits_broadcast(
        large_df.where("id % 1000 = 0")
    )
    assert not fits_broadcast(large_df)
    assert not fits_broadcast(
        large_df.where("id % 1000 = 0").selectExpr("repeat('x', 10000) AS text")
    )


@pytest.mark.parametrize("n_edges", [0, 1, 2, 7, 8, 100])
def test_bucket_index_matches_searchsorted(spark, n_edges):
    edges = [2.0 * edge for edge in range(n_edges)]
    result_df = spark.range(-2, 203).selectExpr("id", bucket_index_expr("id", edges))
    assert collect_sorted(result_df) == [
        (value, np.searchsorted(edges, value)) for value in range(-2, 203)
    ]


@pytest.mark.parametrize(
    "score", ["0.5D", "IF(id % 3 = 0, 0.5D, id / 1e4)", "0.5D + id * 1e-15"]
)
def test_tied_and_near_equal_scores_are_bucketed_evenly_and_ranked_exactly(
    spark, score
):
    df = spark.range(10_000).selectExpr("id", f"{score} AS score")
    order = build_value_order(df, "-score", "id")
    assert max_partition_share(df, expr(order.bucket)) < 0.05
    expected_df = df.selectExpr(
        "*", "bigint(row_number() OVER (ORDER BY score DESC, id)) AS place"
    )
    assert_same_rows(with_rank(df, (), order, "place"), expected_df)


def test_ranks_are_exact_with_many_shuffle_partitions(spark, configured):
    df = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "id", "IF(id % 3 = 0, 0.5D, sin(id)) AS score"
    )
    with configured("spark.sql.shuffle.partitions", "8000"):
        order = build_value_order(df, "score", "id")
    assert max_partition_share(df, expr(order.bucket)) < 0.001
    expected_df = df.selectExpr(
        "*", "bigint(row_number() OVER (ORDER BY score, id)) AS place"
    )
    assert_same_rows(with_rank(df, (), order, "place"), expected_df)


def test_running_totals_match_window_function_including_null_group(spark):
    df = spark.range(2_000).selectExpr(
        "id", "nullif(id % 3, 0) AS part", "id % 5 AS amount"
    )
    order = build_random_order(df, "id", 1, "test")
    expected_df = df.selectExpr(
        "*",
        "sum(amount) OVER (PARTITION BY part) AS amount_total",
        f"sum(amount) OVER (PARTITION BY part ORDER BY {order.keys[0]}) AS amount_so_far",
    )
    assert_same_rows(
        with_running_totals(df, ["part"], order, {"amount": "amount"}), expected_df
    )


def test_exact_medians_match_numpy(spark):
    rng = np.random.default_rng(2)
    groups = [
        [5],
        [1, 2],
        [3] * 4,
        [1, 1, 9, 9],
        rng.normal(size=1_001),
        rng.integers(9, size=500),
    ]
    rows = [
        (group_id, float(value))
        for group_id, values in enumerate(groups)
        for value in values
    ] + [(0, None), (99, None)]
    medians_df = exact_medians(
        frame(spark, "part bigint, value double", rows), ["part"], "value"
    )
    assert collect_sorted(medians_df) == [
        (group_id, np.median(values)) for group_id, values in enumerate(groups)
    ]


def test_check_reading_times_distributes_skewed_stay_without_sorting(spark, configured):
    midnight = "TIMESTAMP_NTZ '2024-01-01'"
    cohort_df = spark.range(50).selectExpr("id AS stay_id", f"{midnight} AS intime")
    charttime_expr = f"timestampadd(HOUR, id % 10, {midnight}) AS charttime"
    readings_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "IF(id < 15000, 7, id % 100) AS stay_id", charttime_expr
    )
    with configured("spark.sql.autoBroadcastJoinThreshold", "1"), configured(
        "spark.sql.adaptive.enabled", "false"
    ):
        checked_df = check_reading_times(readings_df, cohort_df, "stay_id", 6)
        assert (
            "Sort" not in executed_plan(checked_df)
            and max_partition_share(checked_df, spark_partition_id()) < 0.5
        )
        assert collect_sorted(checked_df.groupBy("fault").count()) == [
            (None, 12_250),
            ("after", 5_250),
            ("unmapped", 2_500),
        ]


def test_falls_back_to_sort_merge_join_when_lookup_is_too_large_to_hash(
    spark, configured, monkeypatch
):
    monkeypatch.setattr(joins, "HASHED_BYTES", 10)
    with configured("spark.sql.autoBroadcastJoinThreshold", "1"), configured(
        "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = joins.join_unsorted(spark.range(200), spark.range(100), ["id"])
        assert "SortMergeJoin" in executed_plan(joined_df) and joined_df.count() == 100
