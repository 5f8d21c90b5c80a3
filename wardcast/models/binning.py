"""Feature binning (one byte per feature) and the shared Spark pass that finds the next splits for all active tree fits.

A pass builds histograms per partition, aggregates them across partitions and selects the splits on the
executors, so only the splits are collected to the driver. Passes are RDD jobs because a fit runs hundreds of
them over the same cached arrays, and query planning would cost more than the pass itself.
"""

import gc
import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Row, SparkSession

from wardcast.functions.numeric import round_double
from wardcast.functions.sql import summarize
from wardcast.models.predictors import as_matrix
from wardcast.models.training_rows import INPUT_DECIMALS, Holdout, TrainingRows, outside
from wardcast.operators.ordering import with_running_totals, build_value_order
from wardcast.session import get_total_cores
from wardcast.sources import files
from wardcast.sources.scratch import materialize, get_scratch_root

MAX_BINS = 32
NO_SPLIT = -1

# Maximum number of partitions whose partial sums are merged in one tree-aggregation step.
FAN_IN = 64


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value to a pseudorandom 64-bit integer with SplitMix64 (Steele, Lea and Flood, 2014)."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def derive_tree_seeds(seed: int, tree_ids: Sequence[int]) -> np.ndarray:
    """Derive one seed per tree, which determines all of that tree's random choices."""
    return splitmix64(splitmix64(np.array([seed])) + np.array(tree_ids, np.uint64))


class SplitGrid(NamedTuple):
    """All candidate splits, numbered feature by feature. ``offsets`` holds the index of each feature's first split."""

    offsets: np.ndarray
    thresholds: np.ndarray

    def tests(self, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature index and threshold of each split, or -1 and 0 for NO_SPLIT."""
        return (
            self.offsets.searchsorted(splits, "right") - 1,
            np.append(self.thresholds, 0.0)[splits],
        )

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Map each value in a feature matrix to its bin index: the number of that feature's thresholds below it."""
        per_feature = np.split(self.thresholds, self.offsets[1:-1])
        return np.column_stack(
            [
                edges.searchsorted(values).astype(np.uint8)
                for edges, values in zip(per_feature, features.T)
            ]
        )


class BinnedBlock(NamedTuple):
    """The binned stays of one partition in one ``view``, which is the index of the holdout they exclude.

    ``bins`` has one row per stay but is stored column-major, because every pass reads it feature by feature.
    """

    view: int
    partition: int
    offsets: np.ndarray
    keys: np.ndarray
    labels: np.ndarray
    bins: np.ndarray
    state: Any = None

    def chances(self, seeds: np.ndarray) -> np.ndarray:
        """Return a uniform draw in [0, 1) per tree and stay, determined only by the tree's seed and the stay's id."""
        return (splitmix64(seeds[:, None] ^ self.keys) >> 11) / 2.0**53

    def tests(self, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each split's feature index and the highest bin it routes left. NO_SPLIT routes every bin left."""
        features = np.maximum(self.offsets.searchsorted(splits, "right") - 1, 0)
        return features, np.where(
            splits == NO_SPLIT, MAX_BINS, splits - self.offsets[features]
        ).astype(np.uint8)


def fit_split_grids(
    rows: TrainingRows, holdouts: Sequence[Holdout | None]
) -> list[SplitGrid]:
    """Compute each holdout's candidate splits from exact quantile bins of the rows outside it.

    All holdouts share one value-count aggregation. A low-cardinality feature gets one bin per value, however rare.
    """
    views = range(len(holdouts))
    exploded_df = rows.table.selectExpr(
        "*", "posexplode(input_values) AS (position, _value)"
    )
    values_df = exploded_df.selectExpr(
        "*", f"{round_double('_value', INPUT_DECIMALS)} AS value"
    )
    count_exprs = (
        f"count_if({outside(holdout)}) AS n{view}"
        for view, holdout in enumerate(holdouts)
    )
    counts_df = materialize(summarize(values_df, ["position", "value"], *count_exprs))
    sum_exprs = {f"n{view}": f"n{view}" for view in views} | {
        f"distinct{view}": f"least(n{view}, 1)" for view in views
    }
    cumulative_df = with_running_totals(
        counts_df, ["position"], build_value_order(counts_df, "value"), sum_exprs
    )

    def build_bin_expr(view: int) -> str:
        return f"""CASE
            WHEN n{view} = 0 THEN NULL
            WHEN distinct{view}_total <= {MAX_BINS} THEN distinct{view}_so_far
            ELSE {MAX_BINS} * (2 * n{view}_so_far - n{view}) div (2 * n{view}_total) END"""

    binned_df = cumulative_df.selectExpr(
        "position",
        "value",
        f"posexplode(array({', '.join(map(build_bin_expr, views))})) AS (nth, bin)",
    )
    group_cols = ["nth", "position", "bin"]
    bin_ranges = summarize(
        binned_df.where("bin IS NOT NULL"), group_cols, "min(value)", "max(value)"
    ).toArrow()
    view_ids, position, _, low, high = (
        column.to_numpy()
        for column in bin_ranges.sort_by([(c, "ascending") for c in group_cols])
    )
    midpoints = high[:-1] / 2 + low[1:] / 2
    same_feature = position[:-1] == position[1:]
    view_masks = (
        same_feature & (view_ids[:-1] == view) & (view_ids[1:] == view)
        for view in views
    )
    return [
        SplitGrid(
            position[1:][mask].searchsorted(np.arange(rows.width + 1)), midpoints[mask]
        )
        for mask in view_masks
    ]


def _bin_batches(
    grid: SplitGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = splitmix64(batch["stay_id"].to_numpy())
        labels = batch["label"].to_numpy().astype(np.uint8)
        arrays = {
            "keys": keys,
            "labels": labels,
            "bins": grid.bins(as_matrix(batch["input_values"])),
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _build_block(
    view: int, offsets: np.ndarray, partition: int, batches: Iterable[Row]
) -> Iterator[tuple]:
    if columns := [b"".join(column) for column in zip(*batches)]:
        keys, labels, bins = map(
            np.frombuffer, columns, (np.uint64, np.uint8, np.uint8)
        )
        yield view, partition, offsets, keys, labels, np.asfortranarray(
            bins.reshape(len(keys), -1)
        )


def _freeze_gc() -> None:
    """Freeze existing objects: workers run GC after every task, and rescanning libraries costs more than a pass."""
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()


class Blocks:
    """A cached RDD of blocks, checkpointed to the shared folder so that partitions can be recovered after executor loss.

    Use it as a context manager to release the cache and the checkpoint. Each view has at most ``n_partitions``
    blocks. With fewer blocks than cores, ``n_lanes`` tasks can process each block in parallel, on different trees.
    """

    def __init__(self, spark: SparkSession, blocks: RDD, n_partitions: int):
        get_scratch_root(spark)
        self.spark = spark
        self.n_partitions = n_partitions
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._blocks.checkpoint()
        self._blocks.count()
        self.n_lanes = max(get_total_cores(spark) // self._blocks.getNumPartitions(), 1)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()
        files.delete_folder(self.spark, self._blocks.getCheckpointFile())

    def with_state(self, state_fn: Callable[[BinnedBlock], Any]) -> "Blocks":
        """Return a copy with each block's ``state`` replaced by ``state_fn(block)``."""

        def update_state(fields: tuple) -> tuple:
            block = BinnedBlock(*fields)
            return tuple(block._replace(state=state_fn(block)))

        return Blocks(self.spark, self._blocks.map(update_state), self.n_partitions)

    def in_lanes(self, lane_fns: Sequence[Callable[[BinnedBlock], Iterable]]) -> RDD:
        """Flat-map every function in ``lane_fns`` over the blocks, with one task per function and block."""
        tasks_per_lane = self._blocks.getNumPartitions()

        def process_partition(partition_id: int, blocks: Iterable[tuple]) -> Iterator:
            _freeze_gc()
            for fields in blocks:
                yield from lane_fns[partition_id // tasks_per_lane](
                    BinnedBlock(*fields)
                )

        replicated_rdd = (
            self._blocks
            if len(lane_fns) == 1
            else self.spark.sparkContext.union([self._blocks] * len(lane_fns))
        )
        return replicated_rdd.mapPartitionsWithIndex(process_partition)

    def decide(
        self,
        lane_fns: Sequence[Callable[[BinnedBlock], Iterable[tuple]]],
        finalize_fn: Callable[[Any, Any], Any],
        merge_fn: Callable[[Any, Any], Any] = operator.add,
    ) -> list[tuple]:
        """Run one pass: reduce the partial sums from ``lane_fns`` by key and collect ``(key, finalize_fn(key, total))``.

        Uses tree aggregation, merging FAN_IN partitions per round until each key has a single total.
        """

        def key_by_partition(
            lane_fn: Callable[[BinnedBlock], Iterable[tuple]], block: BinnedBlock
        ) -> Iterator[tuple]:
            return (((key, block.partition), sums) for key, sums in lane_fn(block))

        def key_by_parent(item: tuple) -> tuple:
            (key, group_id), sums = item
            return (key, group_id // FAN_IN), sums

        def finalize(item: tuple) -> tuple:
            (key, _), sums = item
            return key, finalize_fn(key, sums)

        sums_rdd = self.in_lanes(
            [partial(key_by_partition, lane_fn) for lane_fn in lane_fns]
        )
        n_groups = self.n_partitions
        while n_groups > 1:
            n_groups = math.ceil(n_groups / FAN_IN)
            sums_rdd = sums_rdd.map(key_by_parent).reduceByKey(
                merge_fn, math.ceil(sums_rdd.getNumPartitions() / 4)
            )
        return sums_rdd.map(finalize).collect()


class BinnedRows(Blocks):
    """One binned view of the training rows per holdout, with thresholds fitted without the held-out rows.

    The number of blocks in each view is sized to that view's row count.
    """

    def __init__(self, rows: TrainingRows, holdouts: Iterable[Holdout | None]):
        spark = rows.table.sparkSession
        self.rows = rows
        self.holdouts = list(dict.fromkeys(holdouts))
        self.grids, n_blocks = fit_split_grids(rows, self.holdouts), list(
            map(rows.partitions_for, self.holdouts)
        )

        def build_view_rdd(view: int, grid: SplitGrid) -> RDD:
            train_df = rows.table.where(outside(self.holdouts[view])).coalesce(
                n_blocks[view]
            )
            binned_df = train_df.mapInArrow(
                partial(_bin_batches, grid), "keys binary, labels binary, bins binary"
            )
            return binned_df.rdd.mapPartitionsWithIndex(
                partial(_build_block, view, grid.offsets)
            )

        view_rdds = [build_view_rdd(view, grid) for view, grid in enumerate(self.grids)]
        super().__init__(spark, spark.sparkContext.union(view_rdds), max(n_blocks))
