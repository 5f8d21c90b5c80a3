"""Test exact top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from tests.llm.texts import with_conflicting_columns
from tests.support import collect_sorted
from wardcast.llm import topk_search
from wardcast.llm.topk_search import VectorBlock, prune_candidates, top_k
from wardcast.llm.vectors import quantize


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize(("largest", "block_cells"), [(2, 600), (10**8, 1 << 19)])
def test_ranking_is_exact_with_ties_duplicates_and_ragged_vectors(
    spark, largest, block_cells
):
    rng = np.random.default_rng(5)
    rows = [
        (n, rng.integers(-largest, largest, rng.choice([0, 3, 11, 11, 11])).tolist())
        for n in range(900)
    ]
    rows += [(1000 + n, rows[20][1]) for n in range(450)]
    queries = rows[::20]
    candidates = rows + rows[:30] + [(2040, [10**7 * 1024])]
    invalid_rows = [(None, [1]), (2000, None), (2020, [1, None])]
    result_df = top_k(
        table(spark, queries * 2 + invalid_rows),
        table(spark, candidates + invalid_rows),
        7,
        block_cells,
    )
    assert collect_sorted(result_df) == sorted(
        brute_force_top_k(queries, candidates, 7)
    )


def test_bounds_prune_most_pairs_without_false_negatives():
    random_walks = np.random.default_rng(6).integers(-9, 10, (400, 64)).cumsum(axis=1)
    block = VectorBlock.of(np.arange(400), random_walks)
    scores = random_walks @ random_walks.T - np.diag(np.full(400, 10**12))
    thresholds = np.sort(scores, axis=1)[:, -10]
    candidate_mask = np.zeros((400, 400), dtype=bool)
    candidate_mask[prune_candidates(block, block, thresholds)] = True
    assert (
        candidate_mask[scores >= thresholds[:, None]].all()
        and candidate_mask.mean() < 0.05
    )


def test_most_tiles_are_pruned_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(7)
    visited_fractions = []
    original_plan_visits = topk_search.plan_visits
    centroids = np.repeat(rng.choice([-100, 100], (40, 16)), 4, axis=1) + 10
    rows = list(
        enumerate(
            (
                centroids[rng.integers(40, size=2_000)]
                + rng.integers(-5, 6, (2_000, 64))
            ).tolist()
        )
    )

    def spy_plan_visits(query_blocks, candidate_blocks):
        visited_fractions.append(
            (visits := original_plan_visits(query_blocks, candidate_blocks)).count()
            / query_blocks.count()
            / candidate_blocks.count()
        )
        return visits

    monkeypatch.setattr(topk_search, "plan_visits", spy_plan_visits)
    monkeypatch.setattr(topk_search, "BLOCKS_PER_PAGE", 60)
    result_df = top_k(
        table(spark, rows[::20]), table(spark, rows), 3, block_cells=20 * 64
    )
    assert collect_sorted(result_df) == sorted(brute_force_top_k(rows[::20], rows, 3))
    assert visited_fractions[1] < 0.4


def test_large_products_cancel_exactly_and_overflow_raises_only_for_returned_scores(
    spark,
):
    query_df = table(spark, [(0, [2**62, 2**62, 1])])
    candidates_df = table(
        spark, [(1, [2**62, -(2**62), 5]), (2, [1, 0, 1]), (3, [-(2**62), 0, 0])]
    )
    assert collect_sorted(top_k(query_df, candidates_df, 2)) == [
        (0, 1, 2, 2**62 + 1),
        (0, 2, 1, 5),
    ]
    with pytest.raises(Exception, match="exceeds 64 bits"):
        top_k(query_df, candidates_df, 3).collect()


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    two_row_df = table(spark, [(1, [2]), (2, [-3])])
    empty_df = table(spark, [])
    assert collect_sorted(top_k(two_row_df, two_row_df)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        top_k(two_row_df, empty_df).count() == top_k(empty_df, two_row_df).count() == 0
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector_df = spark.createDataFrame(
        [([0.5, -0.0001, math.nan, -math.inf, 1e7, None],)], "vector array<float>"
    )
    assert vector_df.select(quantize("vector", 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        10**7 * 1024,
        None,
    ]
    with pytest.raises(Exception, match="exceeds 64 bits"):
        vector_df.select(quantize("vector", 2**60)).collect()
