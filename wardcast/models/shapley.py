"""Exact Shapley values of a model's raw output, for any number of stays.

Linear models follow Lundberg and Lee (2017). Tree models use the path-dependent (cover-weighted)
TreeSHAP formulation of Lundberg, Erion and Lee (2018), evaluated per leaf over whole Arrow batches.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wardcast.functions.sql import array_literal
from wardcast.models.predictors import CHUNK_CELLS, RiskModel, TreeEnsemble
from wardcast.models.scoring import batch_udf, sum_over_tree_blocks
from wardcast.models.tree_table import TreeTable
from wardcast.operators.explanations import Attributions
from wardcast.operators.imputation import Scaling, fit_scaling

LEAF_BATCH_SIZE = 16_384

# Minimum batch size at which a per-leaf lookup table is faster than computing the values for each stay.
PATTERN_LOOKUP_MIN_STAYS = 2_000


def compute_linear_attributions(
    inputs: DataFrame, model: RiskModel, background: DataFrame
) -> Attributions:
    """Compute each attribution as the coefficient times the scaled input's deviation from the ``background`` mean."""
    linear = model.predictor
    background_mean = fit_scaling(background, len(model.inputs.features)).center
    slopes = array_literal(linear.coefficients / linear.spread, "double")
    attributions_expr = f"transform(input_values, (_value, _at) -> {slopes}[_at] * (_value - {array_literal(background_mean, 'double')}[_at]))"
    scaled_expr = Scaling(linear.center, linear.spread).applied_to("input_values")
    attributions_df = inputs.selectExpr(
        "*", f"{scaled_expr} AS scaled_values", f"{attributions_expr} AS attributions"
    )
    return Attributions(
        attributions_df,
        model.inputs.features,
        float(linear.raw_output(background_mean)),
    )


def _compute_expected_output(trees: TreeEnsemble) -> float:
    tree_means = (
        trees.summed_upwards(trees.value * trees.cover)[trees.roots]
        / trees.cover[trees.roots]
    )
    return float(tree_means.sum() * trees.tree_weight)


def compute_tree_attributions(inputs: DataFrame, model: RiskModel) -> Attributions:
    """Compute Shapley values for a forest or boosted model, using node covers instead of a background dataset."""
    trees = model.predictor
    if isinstance(trees, TreeTable):
        attributions_df = sum_over_tree_blocks(
            inputs, trees, "attributions", _compute_shapley_values
        )
        base_value = sum(
            _compute_expected_output(block) * trees.share_of(block)
            for block in trees.blocks()
        )
    else:
        attributions_df = inputs.withColumn(
            "attributions",
            batch_udf(lambda batch: _compute_shapley_values(trees, batch)),
        )
        base_value = _compute_expected_output(trees)
    return Attributions(attributions_df, model.inputs.features, base_value)


def compute_attributions(
    inputs: DataFrame, model: RiskModel, background: DataFrame
) -> Attributions:
    """Compute Shapley values for any model type. ``background`` is used only for linear models."""
    if model.predictor.kind == "linear":
        return compute_linear_attributions(inputs, model, background)
    return compute_tree_attributions(inputs, model)


class _LeafPaths(NamedTuple):
    """Root-to-leaf paths with the same number of distinct split features; one row per leaf, one column per feature.

    A stay satisfies a path's splits on a feature if its value is in ``(low, high]``. ``share`` is the
    fraction of the training weight that satisfied those splits.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    value: np.ndarray


def _iter_leaf_paths(trees: TreeEnsemble) -> Iterator[_LeafPaths]:
    """Yield all root-to-leaf paths in bounded batches, merging repeated splits on the same feature."""
    parent = np.full(len(trees.feature), -1)
    split_nodes = np.flatnonzero(trees.feature >= 0)
    parent[trees.children[split_nodes]] = split_nodes[:, None]
    leaves = np.flatnonzero((trees.feature < 0) & (parent >= 0))
    for start in range(0, len(leaves), LEAF_BATCH_SIZE):
        leaf = node = leaves[start : start + LEAF_BATCH_SIZE]
        steps = []
        while len(node):
            steps.append(np.stack([trees.feature[parent[node]], leaf, node]))
            has_grandparent = parent[parent[node]] >= 0
            leaf = leaf[has_grandparent]
            node = parent[node][has_grandparent]
        steps = np.concatenate(steps, axis=1)
        feature, leaf, node = steps[:, np.lexsort(steps[:2])]
        threshold = trees.threshold[parent[node]]
        is_left = trees.children[parent[node], 0] == node

        group_starts = np.flatnonzero(
            np.diff(leaf, prepend=-1) | np.diff(feature, prepend=-1)
        )
        low = np.maximum.reduceat(np.where(is_left, -np.inf, threshold), group_starts)
        high = np.minimum.reduceat(np.where(is_left, threshold, np.inf), group_starts)
        cover_fraction = np.multiply.reduceat(
            trees.cover[node] / trees.cover[parent[node]], group_starts
        )
        feature = feature[group_starts]
        leaf = leaf[group_starts]
        path_lengths = np.bincount(leaf)[leaf]
        for path_length in np.unique(path_lengths):
            indices = np.flatnonzero(path_lengths == path_length).reshape(
                -1, path_length
            )
            value = trees.value[leaf[indices[:, 0]]] * trees.tree_weight
            yield _LeafPaths(
                feature[indices],
                low[indices],
                high[indices],
                cover_fraction[indices],
                value,
            )


def _leaf_shares(
    paths: _LeafPaths, follows: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each leaf's contribution to the Shapley values, indexed by leaf, feature and stay.

    Let f be 1 if the stay satisfies a feature's splits (else 0) and s be that feature's cover fraction. Feature i
    gets ``value * (f_i - s_i)`` times the integral over t from 0 to 1 of the product of ``f t + s (1 - t)``
    over the other features. The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
    """
    t = (points[:, None] + 1) / 2
    cover_fraction = paths.share[:, None]
    follows = follows.astype(np.float64)
    off_path_factor = cover_fraction * (1 - t)
    product = np.exp(
        np.log1p(t / off_path_factor) @ follows
        + np.log(off_path_factor).sum(axis=2, keepdims=True)
    )
    scale = paths.value[:, None, None] * (weights[:, None] / 2)
    off_path_coef = -scale / (1 - t)
    on_path_coef = scale * (1 - cover_fraction) / (off_path_factor + t)
    return (
        follows * ((on_path_coef - off_path_coef).mT @ product)
        + off_path_coef.mT @ product
    )


def _chunk_paths(paths: _LeafPaths, n_columns: int) -> Iterator[_LeafPaths]:
    chunk_size = max(1, CHUNK_CELLS // (paths.feature.shape[1] * n_columns))
    for start in range(0, len(paths.value), chunk_size):
        yield _LeafPaths(*(array[start : start + chunk_size] for array in paths))


def _accumulate_by_stay(
    totals: np.ndarray, by_feature: np.ndarray, group: _LeafPaths, quadrature: tuple
) -> None:
    for paths in _chunk_paths(group, by_feature.shape[1]):
        feature_values = by_feature[paths.feature]
        follows = (feature_values > paths.low[..., None]) & (
            feature_values <= paths.high[..., None]
        )
        for path_features, contributions in zip(
            paths.feature, _leaf_shares(paths, follows, *quadrature)
        ):
            totals[path_features] += contributions


def _accumulate_by_pattern(
    totals: np.ndarray, by_feature: np.ndarray, group: _LeafPaths, quadrature: tuple
) -> None:
    """Precompute each leaf's contributions for every bitmask of satisfied splits, then look up each stay's bitmask."""
    path_length = group.feature.shape[1]
    patterns = np.arange(2**path_length) >> np.arange(path_length)[::-1, None] & 1
    for paths in _chunk_paths(group, 2**path_length):
        for path_features, lows, highs, lookup_table in zip(
            *paths[:3], _leaf_shares(paths, patterns, *quadrature)
        ):
            pattern = np.zeros(
                by_feature.shape[1], np.min_scalar_type(2**path_length - 1)
            )
            for feature, low, high in zip(path_features, lows, highs):
                pattern += pattern + (
                    (by_feature[feature] > low) & (by_feature[feature] <= high)
                )
            pattern = pattern.astype(np.intp)
            for feature, contributions in zip(path_features, lookup_table):
                totals[feature] += contributions[pattern]


def _compute_shapley_values(trees: TreeEnsemble, inputs: np.ndarray) -> np.ndarray:
    """Compute Shapley values for a batch by summing the contributions of all leaves."""
    by_feature = np.ascontiguousarray(inputs.T)
    totals = np.zeros_like(by_feature)
    for group in _iter_leaf_paths(trees):
        path_length = group.feature.shape[1]
        accumulate = (
            _accumulate_by_pattern
            if len(inputs) >= max(PATTERN_LOOKUP_MIN_STAYS, 4 * 2**path_length)
            else _accumulate_by_stay
        )
        accumulate(
            totals,
            by_feature,
            group,
            np.polynomial.legendre.leggauss((path_length + 1) // 2),
        )
    return totals.T
