"""Tests for Shapley values against their definition, and for the tables derived from them."""

import itertools
import math

import numpy as np
import pytest

from tests.support import assert_same_rows, at, frame, collect_sorted, write_tables
from tests.ward import PULSE, make_ward_tables
from wardcast.models import shapley
from wardcast.models.predictors import LinearPredictor, RiskModel, TreeEnsemble
from wardcast.models.scoring import score
from wardcast.models.shapley import (
    compute_linear_attributions,
    compute_tree_attributions,
)
from wardcast.operators import explanations, splits
from wardcast.operators.explanations import Attributions
from wardcast.operators.imputation import InputSpec
from wardcast.queries import explanations as queries


def make_inputs_df(spark, matrix):
    rows = [
        (i, list(map(float, row)), list(map(float, row)))
        for i, row in enumerate(matrix)
    ]
    return frame(
        spark,
        "stay_id bigint, raw_values array<double>, input_values array<double>",
        rows,
    )


def make_model(predictor, n_features):
    return RiskModel(
        InputSpec.of({f"x{i:02d}": 0 for i in range(n_features)}), predictor
    )


def collect_attributions(attributions):
    return np.array(
        [
            values
            for _, values in collect_sorted(
                attributions.rows, "stay_id", "attributions"
            )
        ]
    )


def random_tree(rng, n_features, max_depth, leaf_probability=0.2):
    nodes = []

    def build_subtree(cover, remaining_depth):
        nodes.append([-1, 0, 0, 0, cover, rng.normal()])
        node_id = len(nodes) - 1
        if remaining_depth and rng.random() > leaf_probability:
            left_cover = cover * rng.uniform(0.05, 0.95)
            nodes[node_id][:2] = rng.integers(n_features), rng.integers(4)
            nodes[node_id][2:4] = build_subtree(
                left_cover, remaining_depth - 1
            ), build_subtree(cover - left_cover, remaining_depth - 1)
        return node_id

    build_subtree(100.0, max_depth)
    return np.array(nodes, dtype=float)


def expected_output(tree, row, coalition, node=0):
    feature, threshold, left, right, cover, value = tree[node]
    if feature < 0:
        return value
    if feature in coalition:
        return expected_output(
            tree, row, coalition, int(left if row[int(feature)] <= threshold else right)
        )
    return sum(
        tree[int(child)][4] / cover * expected_output(tree, row, coalition, int(child))
        for child in (left, right)
    )


def brute_force_shapley(trees, row):
    n_features = len(row)
    subsets = [
        frozenset(s)
        for size in range(n_features + 1)
        for s in itertools.combinations(range(n_features), size)
    ]
    payoffs = {
        coalition: sum(expected_output(tree, row, coalition) for tree in trees)
        for coalition in subsets
    }
    return [
        sum(
            (payoffs[s | {i}] - payoffs[s])
            / (n_features * math.comb(n_features - 1, len(s)))
            for s in subsets
            if i not in s
        )
        for i in range(n_features)
    ]


def test_linear_attributions_are_relative_to_background_mean(spark):
    model = make_model(
        LinearPredictor(np.zeros(2), np.ones(2), np.array([2.0, -1.0]), 0.5), 2
    )
    result = compute_linear_attributions(
        make_inputs_df(spark, [(2, 1)]), model, make_inputs_df(spark, [(0, 2), (2, 4)])
    )
    assert (result.base_value, collect_attributions(result).tolist()) == (
        -0.5,
        [[2, 2]],
    )


def test_extreme_margins_give_valid_probabilities_and_ties_predict_positive(spark):
    predictor = LinearPredictor(np.zeros(1), np.ones(1), np.ones(1), 0.0)
    scored = score(make_inputs_df(spark, [[-1e6], [0], [1e6]]), predictor)
    assert collect_sorted(scored, "probability", "prediction") == [
        (0, 0),
        (0.5, 1),
        (1, 1),
    ]


def test_feature_outside_decision_path_gets_attribution(spark):
    split_nodes = [(0, 5, 1, 2, 100, 0), (1, 2, 3, 4, 60, 0)]
    tree = np.array(
        [
            *split_nodes,
            (-1, 0, 0, 0, 40, 2),
            (-1, 0, 0, 0, 40, -1),
            (-1, 0, 0, 0, 20, 1),
        ]
    )
    result = compute_tree_attributions(
        make_inputs_df(spark, [(3, 4), (7, 1)]),
        make_model(TreeEnsemble.of("boosted", [tree]), 2),
    )
    assert result.base_value == pytest.approx(0.6)
    assert np.allclose(collect_attributions(result), [(-2 / 3, 16 / 15), (1.6, -0.2)])


@pytest.mark.parametrize(("kind", "divisor"), [("boosted", 1), ("forest", 5)])
def test_tree_attributions_match_brute_force_shapley(spark, kind, divisor):
    rng = np.random.default_rng(5)
    trees = [random_tree(rng, 6, depth) for depth in (0, 1, 3, 7, 8)]
    rows = rng.integers(5, size=(12, 6))
    result = compute_tree_attributions(
        make_inputs_df(spark, rows), make_model(TreeEnsemble.of(kind, trees), 6)
    )
    assert np.allclose(
        collect_attributions(result) * divisor,
        [brute_force_shapley(trees, row) for row in rows],
        atol=1e-12,
    )


def test_attributions_are_additive_for_very_deep_tree(spark):
    rng, depth = np.random.default_rng(6), 40
    chain_nodes = [
        node
        for level in range(depth)
        for node in (
            (level, 0.05, 2 * level + 1, 2 * level + 2, 0.7**level, 0),
            (-1, 0, 0, 0, 0.3 * 0.7**level, level),
        )
    ]
    ensemble = TreeEnsemble.of(
        "boosted", [np.array([*chain_nodes, (-1, 0, 0, 0, 0.7**depth, -9)])]
    )
    rows = rng.random((30, depth))
    result = compute_tree_attributions(
        make_inputs_df(spark, rows), make_model(ensemble, depth)
    )
    assert np.allclose(
        result.base_value + collect_attributions(result).sum(axis=1),
        ensemble.raw_output(rows),
        atol=1e-10,
    )


def test_sampled_importance_is_exact_for_small_cohort(spark, ward_folder):
    exact = queries.global_importance(spark, ward_folder).where(
        "model_name = 'boosted'"
    )
    sampled = queries.sampled_importance(spark, ward_folder).drop("n_sampled")
    assert_same_rows(
        sampled.toDF("feature", "mean_abs_shap"),
        exact.select("feature", "mean_abs_shap"),
    )


def test_sampled_importance_is_within_error_bound_unless_sample_is_biased(
    spark, tmp_path, monkeypatch
):
    tables = make_ward_tables()
    stay_ids = range(2_000, 6_000)
    tables["icustays"] += [
        (stay_id, stay_id, stay_id, "Burns", at(0), at(60)) for stay_id in stay_ids
    ]
    tables["chartevents"] += [
        (stay_id, PULSE, at(1), 20 + stay_id // 60) for stay_id in stay_ids
    ]
    folder = write_tables(tmp_path, **tables)
    attributions = (
        queries.tree_attributions(spark, folder)
        .where("model_name = 'boosted'")
        .toPandas()
    )
    abs_shap = attributions.attribution.abs().groupby(attributions.feature)

    def is_within_bound() -> bool:
        result = (
            queries.sampled_importance(spark, folder)
            .toPandas()
            .set_index("feature")
            .sort_index()
        )
        assert set(result.n_sampled) == {2_000}
        return all(
            (result.mean_abs_shap_estimate - abs_shap.mean()).abs()
            <= 6 * abs_shap.std(ddof=0) / 2_000**0.5 + 1e-9
        )

    assert is_within_bound()
    monkeypatch.setattr(
        splits, "sample_keys", lambda cohort: cohort.orderBy("stay_id").limit(2_000)
    )
    assert not is_within_bound()


@pytest.fixture(scope="module")
def four_shares(spark):
    schema = "stay_id bigint, raw_values array<double>, input_values array<double>, attributions array<double>"
    df = frame(
        spark,
        schema,
        [(1, [None, 1, 2, 3], [9, 1, 2, 3], [1e-12, -2.0, 2.0 + 1e-12, 0.5])],
    )
    return Attributions(
        df, ("dbp_min", "lactate_count", "lactate_max", "sbp_last"), 1.0
    )


@pytest.mark.parametrize(
    ("bars", "last_bar"), [(4, ("dbp_min", 1)), (3, ("(other)", 2))]
)
def test_waterfall_has_remainder_bar_only_when_features_exceed_bars(
    four_shares, bars, last_bar
):
    *_, last_row = rows = sorted(
        explanations.build_waterfall_table(four_shares, bars).collect()
    )
    assert len(rows) == bars + 1 and (last_row.feature, last_row.n_features) == last_bar
    assert last_row.running_total == pytest.approx(1.5)


def test_dependence_table_uses_fallback_features_and_skips_unmatched_lists(four_shares):
    selected = collect_sorted(
        explanations.build_dependence_table(four_shares),
        "list_number",
        "feature",
        "importance_rank",
    )
    assert selected == [(1, "sbp_last", 3), (3, "lactate_max", 2)]


def test_large_batch_computes_leaf_attributions_per_pattern_not_per_stay(monkeypatch):
    rng = np.random.default_rng(11)
    ensemble = TreeEnsemble.of("boosted", [random_tree(rng, 5, 4) for _ in range(4)])
    rows = rng.choice([*ensemble.threshold[ensemble.feature >= 0], -9, 9], (2_500, 5))
    batch_sizes = []
    original_leaf_shares = shapley._leaf_shares

    def spy_leaf_shares(paths, follows, *quadrature):
        batch_sizes.append(follows.shape[-1])
        return original_leaf_shares(paths, follows, *quadrature)

    monkeypatch.setattr(shapley, "_leaf_shares", spy_leaf_shares)
    lookup_values = shapley._compute_shapley_values(ensemble, rows)
    assert max(batch_sizes) <= 2**4
    assert np.allclose(
        lookup_values[:500],
        shapley._compute_shapley_values(ensemble, rows[:500]),
        rtol=0,
        atol=1e-13,
    )
