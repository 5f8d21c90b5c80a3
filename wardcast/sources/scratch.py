"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wardcast.errors import WardcastError
from wardcast.sources.files import join_path, delete_folder, delete_on_exit

_scoped_temp_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root folder, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder deleted on application exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise WardcastError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="wardcast-")
        delete_on_exit(spark, folder)
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root for the outputs of one run."""
    return join_path(get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once for reuse and truncate its lineage.

    The result is written as Parquet, which is several times smaller than a checkpoint, supports column
    pruning and has size statistics. The output folder is private to this run and deleted on application exit.
    """
    spark = frame.sparkSession
    folder = new_scratch_path(spark, "scratch")
    frame.write.parquet(folder)
    if (scoped_folders := _scoped_temp_folders.get()) is None:
        delete_on_exit(spark, folder)
    else:
        scoped_folders.append(folder)
    materialized_df = spark.read.schema(frame.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(df: DataFrame) -> None:
    """Delete the files of a ``materialize`` result that will not be read again. No-op for any other DataFrame."""
    if folder := _materialized_folders.pop(df, None):
        delete_folder(df.sparkSession, folder)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's ``materialize`` output on exit, so that long-running jobs don't accumulate scratch files."""
    token = _scoped_temp_folders.set(scoped_folders := [])
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in scoped_folders:
            delete_folder(spark, folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
