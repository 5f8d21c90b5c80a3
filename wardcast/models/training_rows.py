"""The cached training table shared by all fits in a job, with deterministic partitioning and row order."""

import math
from collections.abc import Collection
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame

# Equal means can differ in their last bits depending on summation order, so inputs are compared at this precision.
INPUT_DECIMALS = 9

# Every fit reads all partitions; this only controls the amount of work per task.
ROWS_PER_PARTITION = 50_000


class Holdout(NamedTuple):
    """The fold to exclude from training or, if ``inverted``, the only fold to train on."""

    column: str
    fold: int
    inverted: bool = False

    def admits(self, folds: int | np.ndarray) -> bool | np.ndarray:
        """Return whether rows in the given folds are included in training."""
        return (folds == self.fold) == self.inverted


def outside(holdout: Holdout | None) -> str:
    """Return the SQL predicate that selects the training rows for a holdout."""
    return (
        f"{holdout.column} {'=' if holdout.inverted else '!='} {holdout.fold}"
        if holdout
        else "true"
    )


class FitSpec(NamedTuple):
    """Specification of a single fit: the learner's settings and an optional holdout fold."""

    settings: Any
    holdout: Holdout | None = None


class TrainingRows:
    """Training data with ``stay_id``, a binary ``label``, the fold columns and ``input_values``.

    Use as a context manager to persist the table on entry and unpersist it on exit. Rows are partitioned and
    sorted by ``stay_id``, so a partition is recomputed identically after an executor failure.
    """

    def __init__(
        self, examples: DataFrame, n_features: int, folds: Collection[str] = ()
    ):
        self.width = n_features
        self._cells = examples.groupBy("label", *folds).count().collect()
        self.n_partitions = self.partitions_for(None)
        training_df = examples.select("stay_id", "label", *folds, "input_values")
        self.table = training_df.repartition(
            self.n_partitions, "stay_id"
        ).sortWithinPartitions("stay_id")

    def __enter__(self) -> Self:
        self.table.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self.table.unpersist()

    def class_counts(self, holdout: Holdout | None) -> np.ndarray:
        """Return the negative and positive training row counts for a holdout."""
        group_counts = [
            row
            for row in self._cells
            if holdout is None or holdout.admits(row[holdout.column])
        ]
        return np.array(
            [
                sum(row["count"] for row in group_counts if row.label == label)
                for label in (0, 1)
            ]
        )

    def partitions_for(self, holdout: Holdout | None) -> int:
        """Return the number of partitions needed for a holdout's training rows."""
        return max(math.ceil(self.class_counts(holdout).sum() / ROWS_PER_PARTITION), 1)

    def balanced_weights(self, holdout: Holdout | None) -> np.ndarray:
        """Return the negative and positive class weights that give each class half of the total weight."""
        counts = self.class_counts(holdout)
        return counts.sum() / (2 * counts)
