"""Class-balanced random forests (Breiman, 2001), trained with one pass per level for many trees across all folds.

All randomness is hash-based: bootstrap samples hash the tree and stay, and candidate features hash the path to
the node. A tree therefore does not depend on the other trees or on its depth limit, so a forest with fewer or
shallower trees can be obtained by truncating a larger one.

Levels synchronize only to merge the histograms of a fold's blocks. If each fold has a single block, there is
nothing to merge, and each task grows its share of the trees to full depth in one pass.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import ClassVar, NamedTuple

import numpy as np

from wardcast.models import tree_table
from wardcast.models.binning import (
    MAX_BINS,
    NO_SPLIT,
    BinnedRows,
    BinnedBlock,
    SplitGrid,
    splitmix64,
    derive_tree_seeds,
)
from wardcast.models.predictors import CHUNK_CELLS, TreeEnsemble
from wardcast.models.training_rows import FitSpec
from wardcast.models.tree_table import TreeCollector, TreeTable
from wardcast.session import map_concurrently
from wardcast.settings import SEED

# Poisson(1) bootstrap: a stay's draw count is the number of these CDF values that its uniform variate exceeds.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(draws) for draws in range(16)])

# Within a block, a node's counts of stays, negative draws and positive draws are packed into one integer at these bits.
COUNT_BITS = 21
COUNT_SHIFTS = np.arange(3)[:, None] * COUNT_BITS

# Number of nodes whose histograms are shuffled and evaluated as one batch.
NODE_BATCH_SIZE = 512

# Approximate number of (tree, stay) pairs that a task routes at a time when it grows trees locally.
ROUTING_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. Each tree uses a bootstrap sample, and each split considers sqrt(n_features).

    A leaf holds at least ``min_leaf`` distinct stays, regardless of their draw counts. If ``max_depth`` is
    None, the depth is unlimited and tree size grows with the data.
    """

    family: ClassVar[str] = "forest"
    n_trees: int = 200
    max_depth: int | None = 8
    min_leaf: int = 10
    seed: int = SEED

    def __post_init__(self):
        if min(self.n_trees, self.depth_limit, self.min_leaf) < 1:
            raise ValueError(
                f"a forest needs a tree, a level and a stay per leaf: {self}"
            )

    @property
    def depth_limit(self) -> float:
        """``max_depth``, or infinity if it is None."""
        return math.inf if self.max_depth is None else self.max_depth

    @property
    def lineage(self) -> "Forest":
        """The grouping key shared by all forests that can be truncated from the same larger forest."""
        return replace(self, n_trees=1, max_depth=None)


class _LevelState(NamedTuple):
    """The state of one view's trees that is sent to the tasks for one pass.

    Nodes are numbered in level order across all trees, so the roots come first. The n-th split node has the
    n-th pair of children. ``open`` lists the nodes eligible for splitting, and ``paths`` holds their path hashes.
    """

    seeds: np.ndarray
    splits: np.ndarray
    open: np.ndarray
    paths: np.ndarray
    offsets: np.ndarray
    class_weights: np.ndarray
    min_leaf: int


def sample_candidate_features(paths: np.ndarray, n_features: int) -> np.ndarray:
    """Sample sqrt(``n_features``) distinct features for each node, using Floyd's algorithm."""
    candidates = np.empty((len(paths), math.isqrt(n_features)), np.intp)
    for i, upper in enumerate(range(n_features - candidates.shape[1], n_features)):
        sampled = (splitmix64(paths ^ upper) % (upper + 1)).astype(np.intp)
        candidates[:, i] = np.where(
            (candidates[:, :i] == sampled[:, None]).any(axis=1), upper, sampled
        )
    return candidates


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def _has_open_descendant(level: _LevelState) -> np.ndarray:
    """Return a mask of the nodes that have an open descendant."""
    parents = np.flatnonzero(level.splits != NO_SPLIT)
    n_roots = len(level.seeds)
    is_ancestor = np.zeros(len(level.splits), bool)
    nodes = level.open
    while nodes[0] >= n_roots:
        nodes = parents[(nodes - n_roots) // 2]
        is_ancestor[nodes := nodes[_find_run_starts(nodes)]] = True
    return is_ancestor


def _draw_bootstrap_samples(
    seeds: np.ndarray, block: BinnedBlock
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tree index, stay index and uniform variate of each in-bag (tree, stay) pair, ordered by tree."""
    uniforms = block.chances(seeds).ravel()
    in_bag = np.flatnonzero(uniforms >= POISSON_CDF[0])
    tree = in_bag // len(block.keys)
    return tree, in_bag - tree * len(block.keys), uniforms.take(in_bag)


def _places(open_nodes: np.ndarray, n_nodes: int) -> np.ndarray:
    """Map each node to its position in ``open_nodes``, or to the sentinel ``len(open_nodes)`` if it is not open."""
    positions = np.full(n_nodes, len(open_nodes), np.min_scalar_type(len(open_nodes)))
    positions[open_nodes] = np.arange(len(open_nodes))
    return positions


def _group_by_open_node(
    positions: np.ndarray, n_open: int, *columns: np.ndarray
) -> list[np.ndarray]:
    """Filter ``positions`` and ``columns`` to the stays in open nodes, sorted by node."""
    order = np.argsort(positions, kind="stable")[: np.count_nonzero(positions < n_open)]
    return [column.take(order) for column in (positions, *columns)]


def _route_to_open_nodes(
    level: _LevelState, block: BinnedBlock
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Route in-bag stays to open nodes, yielding (node positions, stays, packed counts) for each batch of trees.

    A stay stops at the first node without an open descendant. Stopped stays are periodically filtered out.
    """
    n_stays = len(block.keys)
    is_ancestor = _has_open_descendant(level)
    bins = block.bins.T.ravel()
    features, split_bins = block.tests(np.where(is_ancestor, level.splits, NO_SPLIT))
    children = len(level.seeds) + 2 * (np.cumsum(level.splits != NO_SPLIT) - 1)
    left = np.where(is_ancestor, children, np.arange(len(is_ancestor)))
    column_start = features * n_stays
    node_positions = _places(level.open, len(level.splits))
    batch_size = math.ceil(CHUNK_CELLS / n_stays)
    for start in range(0, len(level.seeds), batch_size):
        node, stay, uniforms = _draw_bootstrap_samples(
            level.seeds[start : start + batch_size], block
        )
        node += start
        while n_active := np.count_nonzero(is_active := is_ancestor.take(node)):
            if n_active < 0.7 * len(node):
                active = np.flatnonzero(is_active)
                node = node[active]
                stay = stay[active]
                uniforms = uniforms[active]
            node = left.take(node) + (
                bins.take(column_start.take(node) + stay) > split_bins.take(node)
            )
        positions, stay, uniforms = _group_by_open_node(
            node_positions.take(node), len(level.open), stay, uniforms
        )
        yield positions, stay, _pack_counts(block.labels.take(stay), uniforms)


def _pack_counts(labels: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
    """Pack each in-bag stay's contribution to its node's three counts into one integer."""
    thresholds = POISSON_CDF[POISSON_CDF <= uniforms.max(initial=0)]
    draws = (
        (uniforms >= thresholds[:, None]).sum(axis=0, dtype=np.uint8).astype(np.int64)
    )
    return 1 + (draws << COUNT_BITS * (1 + labels))


def _build_histograms(
    level: _LevelState, block: BinnedBlock, routed_batches: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield sparse histograms: the sorted non-empty (open node, candidate feature, bin) cells and their three counts."""
    bins = block.bins.T.ravel()
    column_starts = sample_candidate_features(level.paths, block.bins.shape[1]) * len(
        block.keys
    )
    cells_per_node = column_starts.shape[1] * MAX_BINS
    for positions, stays, packed_counts in routed_batches:
        bounds = np.append(_find_run_starts(positions), len(positions))
        nodes = positions[bounds[:-1]].astype(np.intp)
        for start, end in pairwise(
            [*_find_run_starts(nodes // NODE_BATCH_SIZE), len(nodes)]
        ):
            batch_nodes = nodes[start:end]
            sizes = np.diff(bounds[start : end + 1])
            counts = np.zeros(len(batch_nodes) * cells_per_node, np.int64)
            row_slice = slice(bounds[start], bounds[end])
            node_start = np.arange(0, len(counts), cells_per_node).repeat(sizes)
            for i, column_start in enumerate(column_starts[batch_nodes].T):
                cells = column_start.repeat(sizes)
                cells += stays[row_slice]
                np.add.at(
                    counts[i * MAX_BINS :],
                    np.add(node_start, bins.take(cells), out=cells),
                    packed_counts[row_slice],
                )
            nonzero = np.flatnonzero(counts != 0)
            cells = nonzero + (
                (batch_nodes - np.arange(len(batch_nodes))) * cells_per_node
            ).take(nonzero // cells_per_node)
            key = block.view, int(batch_nodes[0]) // NODE_BATCH_SIZE
            yield key, (cells, counts.take(nonzero) >> COUNT_SHIFTS & 2**COUNT_BITS - 1)


def _compute_block_histograms(
    levels: Mapping[int, _LevelState], block: BinnedBlock
) -> Iterator[tuple]:
    if (level := levels.get(block.view)) is not None:
        yield from _build_histograms(level, block, _route_to_open_nodes(level, block))


def _merge_histograms(some: tuple, others: tuple) -> tuple[np.ndarray, np.ndarray]:
    cells, counts = (np.hstack(parts) for parts in zip(some, others))
    order = np.argsort(cells, kind="stable")
    run_starts = _find_run_starts(cells[order])
    return cells[order[run_starts]], np.add.reduceat(
        counts[:, order], run_starts, axis=1
    )


def _find_best_splits(
    levels: Mapping[int, _LevelState], key: tuple[int, int], histograms: tuple
) -> tuple:
    """Return the positions, total counts, best Gini splits and left-child counts for a batch of open nodes."""
    level, (cells, counts) = levels[key[0]], histograms
    n_features = len(level.offsets) - 1
    cells_per_node = math.isqrt(n_features) * MAX_BINS

    def gini_impurity(class_counts: np.ndarray) -> np.ndarray:
        negative, positive = class_counts * level.class_weights[:, None]
        return negative * positive / (negative + positive)

    feature_starts = _find_run_starts(cells // MAX_BINS)
    node_starts = _find_run_starts(cells // cells_per_node)
    left = counts.cumsum(axis=1)
    n_bins = np.diff(feature_starts, append=len(cells))
    n_cells = np.diff(node_starts, append=len(cells))
    left -= (
        left.take(feature_starts, axis=1) - counts.take(feature_starts, axis=1)
    ).repeat(n_bins, axis=1)
    totals = left.take(node_starts + n_cells - 1, axis=1)
    right = totals.repeat(n_cells, axis=1) - left
    split_impurity = np.full(len(cells), np.inf)
    valid = np.flatnonzero(np.minimum(left[0], right[0]) >= level.min_leaf)
    split_impurity[valid] = gini_impurity(left[1:].take(valid, axis=1)) + gini_impurity(
        right[1:].take(valid, axis=1)
    )

    positions = cells[node_starts] // cells_per_node
    min_impurity = np.minimum.reduceat(split_impurity, node_starts)
    ties = np.flatnonzero(split_impurity == min_impurity.repeat(n_cells))
    best = ties[ties.searchsorted(node_starts)]
    # Place the threshold midway through the run of bins that are empty in this node.
    candidate_idx, split_bins = np.divmod(
        (cells[best] + cells.take(best + 1, mode="clip") - 1) // 2 % cells_per_node,
        MAX_BINS,
    )
    splits = (
        level.offsets[
            sample_candidate_features(level.paths[positions], n_features)[
                np.arange(len(node_starts)), candidate_idx
            ]
        ]
        + split_bins
    )
    return (
        positions,
        totals,
        np.where(
            min_impurity < gini_impurity(totals[1:]) * (1 - 1e-12), splits, NO_SPLIT
        ),
        left[:, best],
    )


class _ForestBuilder:
    """Grows a batch of trees for one view.

    The lists hold one array per level; ``paths`` and ``open`` describe the last level only.
    """

    def __init__(
        self,
        settings: Forest,
        tree_ids: range,
        depth_limits: np.ndarray,
        grid: SplitGrid,
        weights: np.ndarray,
    ):
        self.min_leaf = settings.min_leaf
        self.depth_limits = depth_limits
        self.grid = grid
        self.weights = weights
        self.first = tree_ids.start
        self.seeds = self.paths = derive_tree_seeds(settings.seed, tree_ids)
        self.trees = [np.arange(len(tree_ids))]
        self.counts = [np.zeros((3, len(tree_ids)), np.int64)]
        self.splits = []
        self.open = np.arange(len(tree_ids))

    def level(self) -> _LevelState:
        """Return the state for the next pass."""
        splits = np.concatenate(
            [*self.splits, np.full(len(self.paths), NO_SPLIT, np.int32)]
        )
        node_ids = len(splits) - len(self.paths) + self.open
        paths = self.paths[self.open]
        return _LevelState(
            self.seeds,
            splits,
            node_ids,
            paths,
            self.grid.offsets,
            self.weights,
            self.min_leaf,
        )

    def advance(self, split_results: Sequence[tuple]) -> None:
        """Apply the chosen splits and open the children that are impure, large enough and within the depth limit."""
        splits = np.full(len(self.paths), NO_SPLIT, np.int32)
        left = np.zeros_like(self.counts[-1])
        for positions, totals, best_splits, left_counts in split_results:
            nodes = self.open[positions]
            self.counts[-1][:, nodes], splits[nodes], left[:, nodes] = (
                totals,
                best_splits,
                left_counts,
            )
        parents = np.flatnonzero(splits != NO_SPLIT)
        self.splits.append(splits)
        self.trees.append(trees := np.repeat(self.trees[-1][parents], 2))
        self.counts.append(
            counts := np.stack([left, self.counts[-1] - left], axis=2)[
                :, parents
            ].reshape(3, -1)
        )
        self.paths = splitmix64(
            ~self.paths[parents, None] + np.arange(2, dtype=np.uint64)
        ).ravel()
        can_split = (counts[0] >= 2 * self.min_leaf) & counts[1:].all(axis=0)
        self.open = np.flatnonzero(
            can_split & (len(self.splits) < self.depth_limits[trees])
        )

    def finish_on(self, block: BinnedBlock) -> None:
        """Grow all levels from the view's only block, routing each stay incrementally from its current node."""
        (positions, stays, uniforms), bins = (
            _draw_bootstrap_samples(self.seeds, block),
            block.bins.T.ravel(),
        )
        packed_counts = _pack_counts(block.labels.take(stays), uniforms)
        while len(parents := self.open):
            level = self.level()
            histograms = _build_histograms(
                level, block, [(positions, stays, packed_counts)]
            )
            self.advance(
                [
                    _find_best_splits({block.view: level}, *node_batch)
                    for node_batch in histograms
                ]
            )

            splits = self.splits[-1][parents]
            positions = positions.astype(np.intp)
            features, split_bins = block.tests(splits)
            # Stays in unsplit nodes go to a sentinel index one past the last child, which is never open.
            left = np.where(
                splits == NO_SPLIT,
                len(self.paths),
                2 * (np.cumsum(splits != NO_SPLIT) - 1),
            )
            goes_right = bins.take(
                (features * len(block.keys)).take(positions) + stays
            ) > split_bins.take(positions)
            positions = _places(self.open, len(self.paths) + 1).take(
                left.take(positions) + goes_right
            )
            positions, stays, packed_counts = _group_by_open_node(
                positions, len(self.open), stays, packed_counts
            )

    def cuts(self, n_trees: Mapping[int | None, int]) -> dict[int | None, dict]:
        """Return the truncated ensemble's fields for each depth whose first ``n_trees`` trees overlap this batch."""
        trees = self.ensemble()
        return {
            depth: vars(trees.cut(n - self.first, depth))
            for depth, n in n_trees.items()
            if self.first < n
        }

    def ensemble(self) -> TreeEnsemble:
        """Build the finished ensemble. A node's value is its weighted positive rate, or 0.5 if it has no samples."""
        trees = np.concatenate(self.trees)
        order = np.argsort(trees, kind="stable")
        negative, positive = np.hstack(self.counts)[1:, order] * self.weights[:, None]
        covers = negative + positive
        values = np.divide(
            positive, covers, out=np.full(len(covers), 0.5), where=covers > 0
        )
        split_conditions = self.grid.tests(self.level().splits[order])
        return TreeEnsemble.of_levels(
            "forest", trees[order], *split_conditions, covers, values
        )


def _grow_trees_locally(
    groves: Mapping[int, list[_ForestBuilder]], n_trees: Mapping, block: BinnedBlock
) -> Iterator[tuple]:
    for builder in groves.get(block.view, ()):
        builder.finish_on(block)
        yield block.view, builder.cuts(n_trees)


def _grow_trees_distributed(
    rows: BinnedRows, groves: Mapping[int, _ForestBuilder], n_trees: Mapping
) -> list[tuple]:
    while levels := {
        view: builder.level() for view, builder in groves.items() if len(builder.open)
    }:
        split_results = rows.decide(
            [partial(_compute_block_histograms, levels)],
            partial(_find_best_splits, levels),
            _merge_histograms,
        )
        for view in levels:
            groves[view].advance(
                [
                    result
                    for (result_view, _), result in split_results
                    if result_view == view
                ]
            )
            tree_table.validate_tree_sizes(
                np.bincount(np.concatenate(groves[view].trees))
            )
    return [(view, builder.cuts(n_trees)) for view, builder in groves.items()]


def _split_range(indices: range, n_parts: int) -> list[range]:
    """Split a range into at most ``n_parts`` non-empty ranges of nearly equal length."""
    bounds = (len(indices) * part // n_parts for part in range(n_parts + 1))
    return [indices[start:end] for start, end in pairwise(bounds) if start < end]


def fit_forests(
    rows: BinnedRows, fits: Sequence[FitSpec], features: Sequence[str]
) -> dict[FitSpec, TreeEnsemble | TreeTable]:
    """Fit forests that share a ``lineage``, growing one per holdout with each tree as deep as any fit requires.

    Trees are grown in batches guaranteed to stay within the model node limit. A forest that exceeds the limit
    spills to a table as it grows. Shallower forests are truncated from it during training, so they do not have
    to be read back from that table on every use.
    """
    (settings,) = {fit.settings.lineage for fit in fits}
    weights_by_view = {
        rows.holdouts.index(fit.holdout): rows.rows.balanced_weights(fit.holdout)
        for fit in fits
    }
    depth_limits = np.zeros(max(fit.settings.n_trees for fit in fits))
    for params, _ in fits:
        depth_limits[: params.n_trees] = np.maximum(
            depth_limits[: params.n_trees], params.depth_limit
        )
    n_stays = max(rows.rows.class_counts(fit.holdout).sum() for fit in fits)
    max_leaves = min(2 ** depth_limits.max(), n_stays / settings.min_leaf)
    batch_size = max(
        int(tree_table.MAX_NODES / (2 * max(max_leaves, 1) * len(weights_by_view))), 1
    )

    n_trees = {
        params.max_depth: params.n_trees
        for params, _ in sorted(fits, key=lambda fit: fit.settings.n_trees)
    }
    collectors = {
        (view, depth): TreeCollector(rows.spark, features, n)
        for view in weights_by_view
        for depth, n in n_trees.items()
    }

    def make_builder(view: int, tree_ids: range) -> _ForestBuilder:
        return _ForestBuilder(
            settings,
            tree_ids,
            depth_limits[tree_ids],
            rows.grids[view],
            weights_by_view[view],
        )

    def grow_batch(tree_ids: range) -> list[tuple]:
        if rows.n_partitions > 1:
            return _grow_trees_distributed(
                rows,
                {view: make_builder(view, tree_ids) for view in weights_by_view},
                n_trees,
            )
        lane_tasks = []
        for lane_tree_ids in _split_range(tree_ids, rows.n_lanes):
            chunks = _split_range(
                lane_tree_ids,
                math.ceil(len(lane_tree_ids) * n_stays / ROUTING_BATCH_SIZE),
            )
            builders = {
                view: [make_builder(view, chunk) for chunk in chunks]
                for view in weights_by_view
            }
            lane_tasks.append(partial(_grow_trees_locally, builders, n_trees))
        return rows.in_lanes(lane_tasks).collect()

    def collect_trees(results: Sequence[tuple], view: int) -> None:
        for depth in n_trees:
            if parts := [
                TreeEnsemble(**by_depth[depth])
                for result_view, by_depth in results
                if result_view == view and depth in by_depth
            ]:
                trees = TreeEnsemble.joined(parts)
                tree_table.validate_tree_sizes(trees.sizes)
                collectors[view, depth].add(trees)

    for start in range(0, len(depth_limits), batch_size):
        tree_ids = range(start, min(start + batch_size, len(depth_limits)))
        map_concurrently(
            rows.spark, partial(collect_trees, grow_batch(tree_ids)), weights_by_view
        )

    forests = {
        (rows.holdouts[view], depth): collectors.pop((view, depth)).trees()
        for view, depth in list(collectors)
    }
    return {
        fit: forests[fit.holdout, fit.settings.max_depth].cut(fit.settings.n_trees)
        for fit in fits
    }
