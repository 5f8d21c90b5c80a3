"""Tests for the cost of the tree learners' training passes. All stays are synthetic."""

import numpy as np
import pytest
from wardcast.models import boosting, forest, training_rows, tree_table
from wardcast.models.binning import NO_SPLIT, BinnedBlock
from wardcast.models.predictors import TreeEnsemble


@pytest.mark.parametrize("n_stays", [1, 300, 40_000])
def test_features_packed_into_shared_codes_keep_separate_histograms(n_stays):
    rng = np.random.default_rng(3)
    n_bins = np.array([32, 1, 32, 5, 20, 7, *[2] * 10])
    bins = rng.integers(n_bins, size=(n_stays, len(n_bins))).astype(np.uint8)
    builder = boosting._HistogramBuilder(
        BinnedBlock(0, 0, np.cumsum([0, *n_bins - 1]), np.arange(n_stays), None, bins)
    )
    assert [len(inputs) for inputs, _, _ in builder.codes(1_024)] == [2, 3, 10]

    levels = [
        (rng.integers(n, size=n_stays), n, rng.integers(-9, 9, (n_stays, 2)) @ [1, 1j])
        for n in (4, 2, 1)
    ]
    for (node_ids, n_nodes, grad_hess), actual in zip(
        levels, builder(levels), strict=True
    ):
        masks = [
            node_ids >= 0,
            *(
                feature_bins == bin_id
                for feature_bins, n in zip(bins.T, n_bins)
                for bin_id in range(1, n)
            ),
        ]
        expected = [
            [grad_hess[mask & (node_ids == node_id)].sum() for mask in masks]
            for node_id in range(n_nodes)
        ]
        assert np.array_equal(actual, expected)


def test_stays_are_routed_only_through_nodes_with_open_descendants():
    splits = np.array([0, 0, 0, 0, NO_SPLIT, 0, *[NO_SPLIT] * 6])
    level = forest._LevelState(
        np.zeros(2), splits, np.array([8, 9]), None, None, None, 1
    )
    assert np.flatnonzero(forest._has_open_descendant(level)).tolist() == [0, 3]


def test_forest_projected_to_exceed_node_limit_is_not_buffered_in_memory(
    spark, monkeypatch
):
    leaf = [-1, 0, 0, 0, 1, 0.5]
    stump = np.array([[0, 0.5, 1, 2, 2, 0], leaf, leaf])
    single_leaf_tree = np.array([leaf])
    monkeypatch.setattr(tree_table, "MAX_NODES", 5)
    collector = tree_table.TreeCollector(spark, ["x"], n_trees=2)
    for tree in (stump, single_leaf_tree):
        collector.add(TreeEnsemble.of("forest", [tree]))
        assert not collector._held
    np.testing.assert_equal(
        vars(collector.trees()),
        vars(TreeEnsemble.of("forest", [stump, single_leaf_tree])),
    )
