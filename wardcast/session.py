"""SparkSession configuration and helpers for running independent jobs concurrently."""

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results; the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use a shuffled hash join for readings when the cohort's partitions are small, to avoid a sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep a few hundred sketches per task in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
    # A run executes hundreds of short query plans, many of which can reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Every training iteration broadcasts its tasks, and each broadcast allocates a full block.
    "spark.broadcast.blockSize": "256k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix domain sockets cut per-iteration training overhead by a third, but need a short path that clusters may lack.
LOCAL_SETTINGS = (
    {"spark.python.unix.domain.socket.enabled": "true"}
    if sys.platform == "linux"
    else {}
)

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    local_conf = LOCAL_SETTINGS if (master or "").partition("[")[0] == "local" else {}
    builder = SparkSession.builder.appName("wardcast").config(
        map={**RECOMMENDED_SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run in parallel."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently[T, R](
    spark: SparkSession,
    job: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[R]:
    """Apply ``job`` to each item in a thread pool, so that one job's straggler tasks overlap with other jobs.

    Results preserve the order of ``items``. The first error is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent zero-argument callables with ``map_concurrently``."""
    return map_concurrently(spark, lambda job: job(), jobs)
