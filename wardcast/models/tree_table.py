"""Tree storage in the ``model_trees`` schema. Ensembles too large for memory stay there and are applied in blocks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wardcast.errors import SchemaMismatchError, SizeLimitExceededError
from wardcast.models.predictors import TreeEnsemble
from wardcast.sources import files
from wardcast.sources.schemas import SCHEMAS, to_ddl
from wardcast.sources.scratch import new_scratch_path

# Maximum number of nodes held in one process or sent to a task. Only a single tree may exceed it.
MAX_NODES = 2_000_000
MAX_TREE_NODES = 10_000_000

TREE_SCHEMA = to_ddl(SCHEMAS["model_trees"])


def validate_tree_sizes(node_counts: np.ndarray) -> None:
    """Raise if any tree is too large for a single task to traverse."""
    if node_counts.max(initial=0) > MAX_TREE_NODES:
        raise SizeLimitExceededError(
            f"a tree has more than {MAX_TREE_NODES:,} nodes; limit its depth or enlarge its leaves"
        )


@dataclass(frozen=True, eq=False)
class TreeTable:
    """An ensemble backed by the ``rows`` DataFrame. Only the sorted tree ``ids`` and their ``sizes`` are in memory."""

    kind: str
    rows: DataFrame
    features: Sequence[str]
    ids: np.ndarray
    sizes: np.ndarray
    max_depth: int | None = None

    def cut(self, n_trees: int, max_depth: int | None = None) -> Self:
        """Truncate the ensemble like ``TreeEnsemble.cut``, without reading any data."""
        depth_limits = [
            limit for limit in (self.max_depth, max_depth) if limit is not None
        ]
        return replace(
            self,
            ids=self.ids[:n_trees],
            sizes=self.sizes[:n_trees],
            max_depth=min(depth_limits, default=None),
        )

    def blocks(self) -> Iterator[TreeEnsemble]:
        """Yield the trees in order, in blocks of at most MAX_NODES nodes. A larger tree gets its own block."""
        validate_tree_sizes(self.sizes)
        end_offsets, first = np.cumsum(self.sizes), 0
        while first < len(self.ids):
            last = max(
                end_offsets.searchsorted(
                    end_offsets[first] - self.sizes[first] + MAX_NODES, "right"
                )
                - 1,
                first,
            )
            block = self._read(
                self.rows.where(
                    f"tree_id BETWEEN {self.ids[first]} AND {self.ids[last]}"
                )
            )
            yield (
                block
                if self.max_depth is None
                else block.cut(len(block.roots), self.max_depth)
            )
            first = last + 1

    def share_of(self, block: TreeEnsemble) -> float:
        """Return the weight of a block's output in the full ensemble's output."""
        return len(block.roots) / len(self.ids) if self.kind == "forest" else 1.0

    def loaded_if_small(self) -> TreeEnsemble | Self:
        """Load the ensemble into memory if it fits within MAX_NODES; otherwise return it unchanged."""
        return next(self.blocks()) if self.sizes.sum() <= MAX_NODES else self

    def _read(self, rows: DataFrame) -> TreeEnsemble:
        trees = (
            rows.select("tree_id", "nodes")
            .toArrow()
            .sort_by("tree_id")["nodes"]
            .combine_chunks()
        )
        nodes = trees.flatten()
        if unknown_features := set(nodes.field("feature").unique().to_pylist()) - {
            None,
            *self.features,
        }:
            raise SchemaMismatchError(
                f"the stored trees name unknown features: {sorted(unknown_features)}"
            )
        feature_indices = pc.index_in(
            nodes.field("feature"), pa.array(self.features)
        ).fill_null(-1)
        numeric_fields = (
            "threshold",
            "left_child",
            "right_child",
            "cover",
            "leaf_value",
        )
        node_matrix = np.column_stack(
            [
                feature_indices,
                *(nodes.field(name).fill_null(0) for name in numeric_fields),
            ]
        )
        return TreeEnsemble.of(
            self.kind, np.split(node_matrix, np.cumsum(trees.value_lengths())[:-1])
        )


def _to_tree_rows(
    trees: TreeEnsemble, features: Sequence[str], first_id: int
) -> pa.Table:
    feature, threshold, left, right, cover, value = np.concatenate(trees.trees()).T
    is_leaf = feature < 0
    fields = {
        "feature": pa.array(features).take(
            pa.array(feature.astype(np.int32), mask=is_leaf)
        ),
        "threshold": pa.array(threshold, mask=is_leaf),
        "left_child": pa.array(left.astype(np.int32), mask=is_leaf),
        "right_child": pa.array(right.astype(np.int32), mask=is_leaf),
        "cover": pa.array(cover),
        "leaf_value": pa.array(value, mask=~is_leaf),
    }
    offsets = np.append(trees.roots, len(feature)).astype(np.int32)
    nodes = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
    tree_ids = first_id + np.arange(len(nodes))
    return pa.table(
        {"tree_id": tree_ids, "model_name": [trees.kind] * len(nodes), "nodes": nodes}
    )


class TreeWriter:
    """Appends blocks of trees to a new table, one file per block, assigning sequential tree IDs from 0."""

    def __init__(self, spark: SparkSession, folder: str, features: Sequence[str]):
        self.spark = spark
        self.folder = folder
        self.features = features
        self.sizes = np.empty(0, np.int64)

    def add(self, block: TreeEnsemble) -> None:
        """Append a block of trees to the table."""
        rows = self.spark.createDataFrame(
            _to_tree_rows(block, self.features, len(self.sizes)), TREE_SCHEMA
        )
        rows.coalesce(1).write.parquet(self.folder, "append")
        self.sizes = np.append(self.sizes, block.sizes)

    def table(self, kind: str) -> TreeTable:
        """Return the trees written so far as a ``TreeTable``."""
        rows = self.spark.read.schema(TREE_SCHEMA).parquet(self.folder)
        return TreeTable(
            kind, rows, self.features, np.arange(len(self.sizes)), self.sizes
        )


class TreeCollector:
    """Buffers trees in memory, spilling to shared scratch storage once ``n_trees`` are projected to exceed MAX_NODES."""

    def __init__(self, spark: SparkSession, features: Sequence[str], n_trees: int):
        self.n_trees = n_trees
        self._held = []
        self._writer = TreeWriter(spark, new_scratch_path(spark, "forest"), features)

    def add(self, block: TreeEnsemble) -> None:
        """Add a block of trees, spilling the buffer if needed."""
        self._held.append(block)
        sizes = np.concatenate([buffered_block.sizes for buffered_block in self._held])
        if len(self._writer.sizes) or sizes.sum() * self.n_trees > MAX_NODES * len(
            sizes
        ):
            while self._held:
                self._writer.add(self._held.pop(0))
            files.delete_on_exit(self._writer.spark, self._writer.folder)

    def trees(self) -> TreeEnsemble | TreeTable:
        """Return all trees collected so far."""
        if not self._held:
            return self._writer.table("forest").loaded_if_small()
        return TreeEnsemble.joined(self._held)
