"""Tests and recursive reference implementations for the tree learners."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests.examples import FEATURES, LABELS, N_TRAIN, TRAIN
from tests.support import assert_same_rows
from wardcast.models import store, training_rows, tree_table
from wardcast.models.binning import MAX_BINS, BinnedBlock, splitmix64, derive_tree_seeds
from wardcast.models.boosting import Boosted
from wardcast.models.forest import POISSON_CDF, Forest, sample_candidate_features
from wardcast.models.predictors import expit
from wardcast.models.scoring import score_predictors
from wardcast.models.shapley import compute_tree_attributions

X, Y = FEATURES[TRAIN], LABELS[TRAIN]


@pytest.fixture(scope="module")
def thresholds():
    """Midpoints between the 32 equal-frequency bins of each feature. The last feature is constant."""
    sorted_values = np.sort(X[:, :-1], axis=0)
    bin_size = N_TRAIN // MAX_BINS
    return [
        *(
            (
                sorted_values[bin_size - 1 : -1 : bin_size]
                + sorted_values[bin_size::bin_size]
            )
            / 2
        ).T,
        [],
    ]


def chances(seed, tree):
    return BinnedBlock(0, 0, None, splitmix64(np.arange(N_TRAIN)), Y, None).chances(
        derive_tree_seeds(seed, [tree])
    )[0]


def brute_force_best_split(node_mask, features, thresholds, score_fn):
    """Return the go-left mask over all training rows for the node's best split, or None if no split improves it."""
    best_split = None
    best_score = score_fn(node_mask) + 1e-6
    for goes_left in (
        X[:, feature] <= threshold
        for feature in features
        for threshold in thresholds[feature]
    ):
        if (
            split_score := score_fn(node_mask & goes_left)
            + score_fn(node_mask & ~goes_left)
        ) > best_score + 1e-9:
            best_split, best_score = goes_left, split_score
    return best_split


def reference_boosting(params, thresholds):
    """Fit boosted trees one node at a time and return the log-odds of the training rows."""
    class_weight = np.where(Y == 1, (1 - Y).sum() / Y.sum(), 1)
    history = [np.zeros(N_TRAIN)]

    def grow(node_mask, sample_weight, remaining_depth):
        probability = expit(
            history[max(len(history) - 1 - remaining_depth * params.overlap, 0)]
        )
        gradient = sample_weight * (probability - Y)
        hessian = sample_weight * probability * (1 - probability)

        def score_node(mask):
            return (
                gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)
                if hessian[mask].sum() >= 1
                else -np.inf
            )

        if not remaining_depth:
            return (
                -params.learning_rate
                * gradient[node_mask].sum()
                / (hessian[node_mask].sum() + 1)
                * node_mask
            )
        if (
            left := brute_force_best_split(
                node_mask, range(X.shape[1]), thresholds, score_node
            )
        ) is None:
            return grow(node_mask, sample_weight, 0)
        return grow(node_mask & left, sample_weight, remaining_depth - 1) + grow(
            node_mask & ~left, sample_weight, remaining_depth - 1
        )

    for tree in range(params.n_trees):
        sample_weight = class_weight * (chances(params.seed, tree) < params.row_share)
        history.append(
            history[-1] + grow(np.ones(N_TRAIN, bool), sample_weight, params.max_depth)
        )
    return history[-1]


def reference_tree(params, tree, thresholds):
    """Fit one random forest tree and return each leaf as (in-bag row mask, weighted positive rate)."""
    weight = (
        POISSON_CDF.searchsorted(chances(params.seed, tree), "right")
        * N_TRAIN
        / (2 * np.bincount(Y))[Y]
    )

    def score_node(mask):
        negative, positive = np.bincount(Y[mask], weight[mask], 2)
        return (
            -negative * positive / (negative + positive)
            if mask.sum() >= params.min_leaf
            else -np.inf
        )

    def grow(node_mask, node_seed, depth):
        (candidates,) = sample_candidate_features(node_seed, X.shape[1])
        if (
            depth == params.max_depth
            or (
                left := brute_force_best_split(
                    node_mask, candidates, thresholds, score_node
                )
            )
            is None
        ):
            return [(node_mask, np.average(Y, weights=weight * node_mask))]
        children = enumerate((node_mask & left, node_mask & ~left))
        return [
            leaf
            for side, child_mask in children
            for leaf in grow(child_mask, splitmix64(~node_seed + side), depth + 1)
        ]

    return grow(weight > 0, derive_tree_seeds(params.seed, [tree]), 0)


def test_bootstrap_is_poisson_and_feature_sampling_is_uniform():
    draws = np.concatenate(
        [POISSON_CDF.searchsorted(chances(1, tree), "right") for tree in range(50)]
    )
    assert (draws.mean(), draws.var(), np.mean(draws > 0)) == pytest.approx(
        (1, 1, 1 - 1 / math.e), abs=0.02
    )
    candidates = sample_candidate_features(derive_tree_seeds(1, range(20_000)), 30)
    assert candidates.shape[1] == 5 and np.diff(np.sort(candidates)).all()
    assert np.bincount(candidates.ravel()) / len(candidates) == pytest.approx(
        5 / 30, abs=0.01
    )


def test_blockwise_scoring_of_stored_boosted_trees_matches_in_memory_model(
    ward, monkeypatch
):
    in_memory = ward.boosted_model
    monkeypatch.setattr(tree_table, "MAX_NODES", 5)
    table_backed = store.read_tree_models(ward.sources, in_memory.inputs)["boosted"]
    inputs = ward.inputs(in_memory.inputs)
    assert [len(block.feature) for block in table_backed.predictor.blocks()] == [7, 4]
    assert_same_rows(
        *(
            score_predictors(inputs, {"boosted": model.predictor})
            for model in (table_backed, in_memory)
        )
    )


@pytest.mark.parametrize("wrong", [{"n_trees": 0}, {"max_depth": 0}])
@pytest.mark.parametrize("family", [Forest, Boosted])
def test_rejects_invalid_hyperparameters(family, wrong):
    with pytest.raises(ValueError):
        family(**wrong)
