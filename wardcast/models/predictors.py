"""Array-backed models: the single representation used for scoring, explanation and serialization to tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, islice
from typing import TYPE_CHECKING, ClassVar

import numpy as np
import pyarrow as pa

from wardcast.operators.imputation import InputSpec

if TYPE_CHECKING:
    from wardcast.models.tree_table import TreeTable

# Approximate number of array elements that fit in a CPU core's cache.
CHUNK_CELLS = 1 << 16


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length arrays to an (n_rows, n_features) matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def expit(log_odds: np.ndarray) -> np.ndarray:
    """Convert ``log_odds`` to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True, eq=False)
class LinearPredictor:
    """A linear model of the log-odds over scaled features."""

    kind: ClassVar[str] = "linear"
    center: np.ndarray
    spread: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def raw_output(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row."""
        return (inputs - self.center) / self.spread @ self.coefficients + self.intercept


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Binary trees stored as flat arrays with one entry per node. Each tree's nodes are contiguous, root first.

    A row goes to the first of a node's ``children`` if its ``feature`` is at most the ``threshold``.
    A leaf has feature -1 and is its own child. ``cover`` is the training weight that reached a node.
    'boosted' trees sum to log-odds; 'forest' trees average to a probability.
    """

    kind: str
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, kind: str, trees: Sequence[np.ndarray]) -> "TreeEnsemble":
        """Build an ensemble from trees with (feature, threshold, left, right, cover, value) rows and per-tree indices."""
        sizes = np.array([len(tree) for tree in trees], dtype=np.intp)
        roots = np.cumsum(sizes) - sizes
        nodes = np.concatenate([np.empty((0, 6)), *trees])
        feature = nodes[:, 0].astype(np.intp)
        global_children = (
            nodes[:, 2:4].astype(np.intp) + np.repeat(roots, sizes)[:, None]
        )
        children = np.where(
            feature[:, None] < 0, np.arange(len(nodes))[:, None], global_children
        )
        return cls(
            kind,
            roots,
            feature,
            nodes[:, 1].copy(),
            children,
            nodes[:, 4].copy(),
            nodes[:, 5].copy(),
        )

    @classmethod
    def joined(cls, parts: Sequence["TreeEnsemble"]) -> "TreeEnsemble":
        """Concatenate the trees of all ``parts``, preserving their order."""
        offsets = np.cumsum([0, *(len(part.feature) for part in parts)])
        reindexed = (
            (
                part.roots + offset,
                part.feature,
                part.threshold,
                part.children + offset,
                part.cover,
                part.value,
            )
            for part, offset in zip(parts, offsets)
        )
        return cls(parts[0].kind, *map(np.concatenate, zip(*reindexed)))

    @classmethod
    def of_levels(
        cls,
        kind: str,
        tree_ids: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        cover: np.ndarray,
        value: np.ndarray,
    ) -> "TreeEnsemble":
        """Build an ensemble from nodes sorted by tree, then in left-to-right level order.

        A root with no training weight gets a cover of 1.
        """
        left = tree_ids + 2 * np.cumsum(feature >= 0) - 1
        children = np.where(
            feature[:, None] < 0,
            np.arange(len(tree_ids))[:, None],
            left[:, None] + np.arange(2),
        )
        roots = np.flatnonzero(np.diff(tree_ids, prepend=-1))
        return cls(
            kind,
            roots,
            feature,
            threshold,
            children,
            np.where(cover > 0, cover, 1.0),
            value,
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of nodes in each tree."""
        return np.diff(self.roots, append=len(self.feature))

    def cut(self, n_trees: int, max_depth: int | None = None) -> "TreeEnsemble":
        """Truncate to the first ``n_trees`` trees, collapsing each node at ``max_depth`` to its leaves' weighted mean."""
        tree_ids = np.repeat(np.arange(len(self.roots)), self.sizes)
        is_leaf = self.feature < 0
        splits = np.concatenate(
            [np.empty(0, np.intp), *islice(self.splits_by_depth(), max_depth)]
        )
        feature = np.full_like(self.feature, -1)
        feature[splits] = self.feature[splits]
        value = np.where(
            is_leaf,
            self.value,
            self.summed_upwards(self.value * self.cover) / self.cover,
        )
        retained = np.append(self.roots, self.children[splits])
        retained = retained[tree_ids[retained] < n_trees]
        retained = retained[np.argsort(tree_ids[retained], kind="stable")]
        return self.of_levels(
            self.kind,
            *(
                array[retained]
                for array in (tree_ids, feature, self.threshold, self.cover, value)
            ),
        )

    def trees(self) -> list[np.ndarray]:
        """Return one node array per tree; the inverse of ``of``."""
        offsets = np.repeat(self.roots, self.sizes)
        nodes = np.column_stack(
            [
                self.feature,
                self.threshold,
                self.children - offsets[:, None],
                self.cover,
                self.value,
            ]
        )
        return np.split(nodes, self.roots)[1:]

    @property
    def tree_weight(self) -> float:
        """The weight of each tree's output in the ensemble sum."""
        return 1 / len(self.roots) if self.kind == "forest" else 1.0

    def splits_by_depth(self) -> Iterator[np.ndarray]:
        """Yield the internal nodes of all trees level by level, starting at the roots."""
        nodes = self.roots
        while len(nodes := nodes[self.feature[nodes] >= 0]):
            yield nodes
            nodes = self.children[nodes].ravel()

    def leaves(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf that each row reaches, as one (n_trees, n_rows) matrix per batch of trees."""
        n_rows = len(inputs)
        flat_inputs = inputs.T.ravel()
        column_start = self.feature * n_rows
        row_idx = np.arange(n_rows)
        depth = sum(1 for _ in self.splits_by_depth())
        batch_size = max(1, CHUNK_CELLS // max(n_rows, 1))
        for start in range(0, len(self.roots), batch_size):
            node = np.repeat(
                self.roots[start : start + batch_size, None], n_rows, axis=1
            )
            for _ in range(depth):
                goes_right = flat_inputs.take(
                    column_start.take(node) + row_idx
                ) > self.threshold.take(node)
                node = self.children.take(2 * node + goes_right)
            yield node

    def raw_output(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's log-odds ('boosted') or probability ('forest'), bitwise identical regardless of batching."""
        total = sum(
            chain.from_iterable(map(self.value.take, self.leaves(inputs))),
            np.zeros(len(inputs)),
        )
        return total / len(self.roots) if self.kind == "forest" else total

    def summed_upwards(self, leaf_values: np.ndarray) -> np.ndarray:
        """Return the sum of ``leaf_values`` over the leaves of each node's subtree."""
        totals = leaf_values.copy()
        for nodes in reversed(list(self.splits_by_depth())):
            totals[nodes] = totals[self.children[nodes]].sum(axis=1)
        return totals


type Predictor = LinearPredictor | TreeEnsemble | TreeTable


@dataclass(frozen=True)
class RiskModel:
    """A predictor and the specification of its inputs."""

    inputs: InputSpec
    predictor: Predictor

    def on_used_features(self) -> "RiskModel":
        """Prune a tree model's inputs to the features it splits on. Table-backed and linear models are unchanged."""
        if not isinstance(self.predictor, TreeEnsemble):
            return self
        feature = self.predictor.feature
        used = np.unique(feature[feature >= 0])
        input_spec = InputSpec.of(
            {self.inputs.features[i]: self.inputs.fill_values[i] for i in used}
        )
        return RiskModel(
            input_spec,
            replace(
                self.predictor,
                feature=np.where(feature < 0, -1, used.searchsorted(feature)),
            ),
        )
