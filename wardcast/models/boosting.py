"""Second-order gradient boosting for log loss (Chen and Guestrin, 2016), with all fits sharing the same passes.

Class weights are balanced, so the optimal constant prediction is a log-odds of 0. Each fit starts from that base
score and applies shrinkage to every tree.

A tree needs one pass per level and one for its leaves. Successive trees are pipelined: the pass that computes one
tree's leaves also finds the next tree's last splits, and so on up to the root of the newest. So 400 trees of depth
5 take 405 passes instead of 2,400. Leaf values are always the Newton step given all earlier trees. Only split
selection uses stale gradients, which lag by at most ``max_depth`` trees.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, groupby
from typing import ClassVar, NamedTuple

import numpy as np

from wardcast.models.binning import (
    MAX_BINS,
    NO_SPLIT,
    BinnedRows,
    BinnedBlock,
    SplitGrid,
    derive_tree_seeds,
)
from wardcast.models.predictors import CHUNK_CELLS, TreeEnsemble, expit
from wardcast.models.training_rows import FitSpec
from wardcast.settings import SEED

# Trees are stored as complete binary trees, so their size doubles with every level.
MAX_DEPTH = 12

# L2 regularization on leaf values, and the minimum hessian per child and minimum gain required to split.
L2_PENALTY = 1.0
MIN_HESSIAN = 1.0
MIN_GAIN = 1e-6

# Derivatives are quantized to multiples of this, so their sums are exact and trees do not depend on partitioning.
RESOLUTION = 2.0**-22

# Checkpoint the stays' log-odds at this interval, so that each pass only has to apply a few trees.
PASSES_PER_CHECKPOINT = 32

# For levels up to this size, evaluating every node's split on every stay is faster than a per-stay lookup.
SMALL_LEVEL_NODES = 16


@dataclass(frozen=True)
class Boosted:
    """Boosting hyperparameters. Each tree samples ``row_share`` of the stays and is scaled by ``learning_rate``.

    Disabling ``overlap`` builds the trees sequentially, which takes ``max_depth + 1`` times as many passes.
    """

    family: ClassVar[str] = "boosted"
    n_trees: int = 400
    max_depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.85
    seed: int = SEED
    overlap: bool = True

    def __post_init__(self):
        if (
            self.n_trees < 1
            or not 1 <= self.max_depth <= MAX_DEPTH
            or not 0 < self.row_share <= 1
        ):
            raise ValueError(
                f"boosting needs a tree, a depth from 1 to {MAX_DEPTH} and a share of the rows: {self}"
            )


def positive_weight(n_negatives: int, n_positives: int) -> float:
    """Return the positive class weight that balances the classes when negatives have weight 1."""
    return n_negatives / max(n_positives, 1)


class _BoostingStep(NamedTuple):
    """The state of one fit that is sent to the tasks for one pass.

    ``splits`` has one row per tree not yet included in the checkpointed log-odds, and ``values`` has one for each
    of those that is finished. For the trees still growing, ``levels`` holds the level to build in this pass and
    ``seeds`` the row sampling seed.
    """

    view: int
    positive_weight: float
    row_share: float
    splits: np.ndarray
    values: np.ndarray
    levels: list[int]
    seeds: np.ndarray


class _TreeRouter:
    """Routes the stays of a block through complete binary trees. Node i has children 2i + 1 and 2i + 2."""

    def __init__(self, block: BinnedBlock):
        self.block = block
        self.by_input = np.ascontiguousarray(block.bins.T)

    def __call__(self, splits: np.ndarray) -> np.ndarray:
        """Return the leaf index, counted from the left, for each tree and stay."""
        chunk_size = max(CHUNK_CELLS // len(self.block.keys), 1)
        return np.vstack(
            [
                self._leaves(splits[start : start + chunk_size])
                for start in range(0, len(splits), chunk_size)
            ]
        )

    def _leaves(self, splits: np.ndarray) -> np.ndarray:
        features, max_left_bin = self.block.tests(splits)
        position = np.zeros(
            (len(splits), len(self.block.keys)), np.min_scalar_type(splits.shape[1])
        )
        for n_nodes in (2**level for level in range(splits.shape[1].bit_length())):
            if n_nodes <= SMALL_LEVEL_NODES:
                nodes = slice(n_nodes - 1, 2 * n_nodes - 1)
                is_above = (
                    self.by_input[features[:, nodes].T]
                    > max_left_bin[:, nodes].T[..., None]
                )
                is_above &= (
                    position == np.arange(n_nodes, dtype=position.dtype)[:, None, None]
                )
                goes_right = is_above.any(axis=0)
            else:
                node, (tree, stay) = position + (n_nodes - 1), np.indices(
                    position.shape, sparse=True
                )
                goes_right = (
                    self.by_input[features[tree, node], stay] > max_left_bin[tree, node]
                )
            position += position + goes_right
        return position


def _compute_log_odds(
    block: BinnedBlock, fit_id: int, step: _BoostingStep, leaves: np.ndarray
) -> np.ndarray:
    base_log_odds = block.state[fit_id] if block.state else np.zeros(len(block.keys))
    return sum(map(np.take, step.values, leaves), base_log_odds)


def _compute_finished_log_odds(
    steps: Mapping[int, _BoostingStep], block: BinnedBlock
) -> dict[int, np.ndarray]:
    """Return each fit's log-odds after applying its finished trees."""
    view_steps = (
        (fit_id, step) for fit_id, step in steps.items() if step.view == block.view
    )
    router = _TreeRouter(block)
    return {
        fit_id: _compute_log_odds(block, fit_id, step, router(step.splits))
        for fit_id, step in view_steps
    }


class _HistogramBuilder:
    """Builds per-node histograms for a block. Column 0 holds the node total, and column s + 1 the bin above split s.

    The bins of several features, such as two measurements or ten flags, are bundled into one mixed-radix code. The
    stays are scanned once per bundle, and each feature's histogram is a marginal of that bundle's joint histogram.
    Sums are exact, so the result does not depend on how features are bundled.
    """

    def __init__(self, block: BinnedBlock):
        self.offsets = block.offsets.tolist()
        self.by_input = block.bins.T
        self._codes = {}
        self.n_bins = (np.diff(block.offsets) + 1).tolist()

    def codes(self, n_codes: int) -> list[tuple[list[int], int, np.ndarray]]:
        """Return each bundle's features (most significant digit first), its cardinality and each stay's code."""
        if n_codes not in self._codes:
            bundles = self._codes[n_codes] = []
            remaining = sorted(
                (feature for feature, n in enumerate(self.n_bins) if n > 1),
                key=self.n_bins.__getitem__,
            )
            while remaining:
                features = []
                size = 1
                code = np.zeros(self.by_input.shape[1], np.uint16)
                while n_candidates := bisect_right(
                    remaining, n_codes // size, key=self.n_bins.__getitem__
                ):
                    features.append(feature := remaining.pop(n_candidates - 1))
                    size *= self.n_bins[feature]
                    code *= self.n_bins[feature]
                    code += self.by_input[feature]
                bundles.append((features, size, code))
        return self._codes[n_codes]

    def __call__(
        self, levels: Sequence[tuple[np.ndarray, int, np.ndarray]]
    ) -> list[np.ndarray]:
        """Build the histograms for each level, given as (node of each stay, node count, values to sum)."""
        nodes, sizes, values = map(np.array, zip(*levels))
        ends = sizes.cumsum()
        chunk_size = max(CHUNK_CELLS // nodes.shape[1], 1)
        # A large joint histogram only pays off if it has no more cells than there are values to accumulate.
        n_codes = MAX_BINS**2 if ends[-1] * MAX_BINS**2 <= nodes.size else MAX_BINS
        sums = np.zeros((ends[-1], self.offsets[-1] + 1), complex)
        rows = nodes + (ends - sizes)[:, None]
        np.add.at(sums[:, 0], rows.ravel(), values.ravel())
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(levels), chunk_size)
        )
        indexed_chunks = [
            (rows[chunk] * n_codes, values[chunk].ravel()) for chunk in chunks
        ]
        index_buffer = np.empty_like(rows[:chunk_size])
        for features, size, code in self.codes(n_codes):
            joint = np.zeros(len(sums) * n_codes, complex)
            for row_start, chunk_values in indexed_chunks:
                np.add.at(
                    joint,
                    np.add(row_start, code, out=index_buffer[: len(row_start)]).ravel(),
                    chunk_values,
                )
            joint = joint.reshape(len(sums), n_codes)[:, :size]
            for feature in features[:-1]:
                joint = joint.reshape(len(sums), self.n_bins[feature], -1)
                sums[:, self.offsets[feature] + 1 : self.offsets[feature + 1] + 1] = (
                    joint[:, 1:].sum(axis=2)
                )
                joint = joint.sum(axis=1)
            sums[
                :, self.offsets[features[-1]] + 1 : self.offsets[features[-1] + 1] + 1
            ] = joint[:, 1:]
        return np.split(sums, ends[:-1])


def _compute_gradient_sums(
    steps: Mapping[int, _BoostingStep], block: BinnedBlock
) -> Iterator[tuple]:
    """For each growing tree, yield its next level's histograms, or its per-leaf gradient, hessian and weight sums.

    Gradient and hessian are packed into one complex number, which halves the cost of building a histogram.
    """
    router = _TreeRouter(block)
    histogram_builder = _HistogramBuilder(block)
    for fit_id, step in steps.items():
        if step.view != block.view:
            continue
        leaves, depth = router(step.splits), step.splits.shape[1].bit_length()
        risk = expit(_compute_log_odds(block, fit_id, step, leaves))
        weight = np.where(block.labels, step.positive_weight, 1.0)
        stats = np.rint(
            np.stack(
                [weight * (risk - block.labels), weight * risk * (1 - risk), weight]
            )
            / RESOLUTION
        )
        derivatives = stats[0] + 1j * stats[1]
        levels_to_split = {}
        for leaf, level, seed in zip(
            leaves[len(step.values) :], step.levels, step.seeds[:, None]
        ):
            scaled_mask = (block.chances(seed)[0] < step.row_share) * RESOLUTION
            if level == depth:
                yield (fit_id, level), np.stack(
                    [np.bincount(leaf, stat * scaled_mask, 2**depth) for stat in stats]
                )
            else:
                levels_to_split[fit_id, level] = (
                    leaf >> depth - level,
                    2**level,
                    derivatives * scaled_mask,
                )
        if levels_to_split:
            yield from zip(
                levels_to_split, histogram_builder(list(levels_to_split.values()))
            )


def _find_best_splits(offsets: np.ndarray, histograms: np.ndarray) -> np.ndarray:
    """Return the highest-gain split for each node, or NO_SPLIT if none qualifies. Ties go to the first split."""

    def compute_score(sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (sums.imag + L2_PENALTY)

    total = histograms[:, :1]
    cumulative = histograms.cumsum(axis=1)
    right = (
        np.repeat(cumulative[:, offsets[1:]], np.diff(offsets), axis=1)
        - cumulative[:, :-1]
    )
    left = total - right
    is_valid = np.minimum(left.imag, right.imag) >= MIN_HESSIAN
    return (
        np.hstack(
            [
                compute_score(total) + MIN_GAIN,
                (compute_score(left) + compute_score(right)) * is_valid,
            ]
        ).argmax(axis=1)
        + NO_SPLIT
    )


def _select_splits_or_leaf_sums(
    offsets: Mapping[int, np.ndarray], key: tuple[int, int], sums: np.ndarray
) -> np.ndarray:
    return _find_best_splits(offsets[key[0]], sums) if np.iscomplexobj(sums) else sums


class _BoostingState:
    """The training state of one fit. Any fit that differs only by having fewer trees is a prefix of it."""

    def __init__(self, settings: Boosted, view: int, weight: float):
        self.settings = settings
        self.view = view
        self.weight = weight
        n_leaves = 2**settings.max_depth
        self.splits = np.full((settings.n_trees, n_leaves - 1), NO_SPLIT, np.int32)
        self.values, self.covers = np.zeros((2, settings.n_trees, n_leaves))
        self.n_settled = 0
        self.n_finished = 0
        self.growing = {0: 0}

    def step(self) -> _BoostingStep:
        """Build the input for the next pass. ``growing`` maps each level to be built to the index of its tree."""
        tree_ids = list(self.growing.values())
        settings = self.settings
        splits = self.splits[self.n_settled : tree_ids[-1] + 1]
        values = self.values[self.n_settled : self.n_finished]
        seeds = derive_tree_seeds(settings.seed, tree_ids)
        return _BoostingStep(
            self.view,
            self.weight,
            settings.row_share,
            splits,
            values,
            list(self.growing),
            seeds,
        )

    def advance(self, level_results: Mapping[int, np.ndarray]) -> None:
        """Apply the per-level results of a pass, and start the next tree if one is due."""
        settings = self.settings
        latest_tree = max(self.growing.values())
        for level, tree in self.growing.items():
            if level == settings.max_depth:
                gradient, hessian, self.covers[tree] = level_results[level]
                self.values[tree] = (
                    -settings.learning_rate * gradient / (hessian + L2_PENALTY)
                )
                self.n_finished += 1
            else:
                nodes = np.arange(2**level - 1, 2 ** (level + 1) - 1)
                exists = (nodes == 0) | (
                    self.splits[tree, (nodes - 1) // 2] != NO_SPLIT
                )
                self.splits[tree, nodes] = np.where(
                    exists, level_results[level], NO_SPLIT
                )
        self.growing = {
            level + 1: tree
            for level, tree in self.growing.items()
            if level < settings.max_depth
        }
        if latest_tree + 1 < settings.n_trees and (
            settings.overlap or not self.growing
        ):
            self.growing[0] = latest_tree + 1

    def ensemble(self, n_trees: int, grid: SplitGrid) -> TreeEnsemble:
        """Build an ensemble from the first ``n_trees`` trees, pruning the descendants of unsplit nodes.

        All stays of an unsplit node land in a single leaf, so summing over its leaves gives its value and cover.
        """
        levels = [np.stack([self.covers[:n_trees], self.values[:n_trees]])]
        while levels[0].shape[2] > 1:
            levels.insert(0, levels[0][..., ::2] + levels[0][..., 1::2])
        covers, values = np.concatenate(levels, axis=2)
        splits = np.hstack(
            [
                self.splits[:n_trees],
                np.full_like(self.values[:n_trees], NO_SPLIT, np.int32),
            ]
        )
        exists = np.hstack(
            [
                np.ones((n_trees, 1), bool),
                np.repeat(self.splits[:n_trees] != NO_SPLIT, 2, axis=1),
            ]
        )
        tree_ids = np.nonzero(exists)[0]
        return TreeEnsemble.of_levels(
            "boosted",
            tree_ids,
            *grid.tests(splits[exists]),
            covers[exists],
            values[exists],
        )


def _balance_steps(
    steps: Mapping[int, _BoostingStep], n_lanes: int
) -> list[dict[int, _BoostingStep]]:
    """Distribute the steps over at most ``n_lanes`` lanes, balancing the number of levels to build in each view."""
    lanes = [{} for _ in range(n_lanes)]
    loads = defaultdict(lambda: np.zeros(n_lanes))
    for fit_id, step in sorted(steps.items(), key=lambda entry: -len(entry[1].levels)):
        least_loaded = loads[step.view].argmin()
        loads[step.view][least_loaded] += len(step.levels)
        lanes[least_loaded][fit_id] = step
    return [lane for lane in lanes if lane]


def _run_passes(rows: BinnedRows, states: Sequence[_BoostingState]) -> Iterator[None]:
    """Advance all unfinished fits by one pass on each iteration of the generator."""
    blocks = rows
    with ExitStack() as checkpoint_stack:
        for n_passes in count():
            active = {
                fit_id: state for fit_id, state in enumerate(states) if state.growing
            }
            if n_passes and n_passes % PASSES_PER_CHECKPOINT == 0:
                blocks = blocks.with_state(
                    partial(
                        _compute_finished_log_odds,
                        {fit_id: state.step() for fit_id, state in active.items()},
                    )
                )
                checkpoint_stack.close()
                checkpoint_stack.enter_context(blocks)
                for state in active.values():
                    state.n_settled = state.n_finished

            steps = {fit_id: state.step() for fit_id, state in active.items()}
            offsets = {
                fit_id: rows.grids[state.view].offsets
                for fit_id, state in active.items()
            }
            lane_fns = [
                partial(_compute_gradient_sums, lane_steps)
                for lane_steps in _balance_steps(steps, blocks.n_lanes)
            ]
            results = dict(
                blocks.decide(lane_fns, partial(_select_splits_or_leaf_sums, offsets))
            )
            for fit_id, state in active.items():
                state.advance(
                    {level: results[fit_id, level] for level in state.growing}
                )
            yield


def fit_boosted(
    rows: BinnedRows, fits: Sequence[FitSpec]
) -> Iterator[dict[FitSpec, TreeEnsemble]]:
    """Train all fits in shared passes and yield them as they finish, in ascending order of tree count."""

    def get_state_key(fit: FitSpec) -> FitSpec:
        return FitSpec(replace(fit.settings, n_trees=1), fit.holdout)

    sorted_fits = sorted(fits, key=lambda fit: fit.settings.n_trees)
    states = {
        key: _BoostingState(
            settings,
            rows.holdouts.index(holdout),
            positive_weight(*rows.rows.class_counts(holdout)),
        )
        for key, (settings, holdout) in {
            get_state_key(fit): fit for fit in sorted_fits
        }.items()
    }
    with closing(_run_passes(rows, list(states.values()))) as passes:
        for n_trees, fit_group in groupby(
            sorted_fits, key=lambda fit: fit.settings.n_trees
        ):
            pending = {fit: states[get_state_key(fit)] for fit in fit_group}
            while any(state.n_finished < n_trees for state in pending.values()):
                next(passes)
            yield {
                fit: state.ensemble(n_trees, rows.grids[state.view])
                for fit, state in pending.items()
            }
