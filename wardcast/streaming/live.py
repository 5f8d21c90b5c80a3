"""Shared streaming utilities: trigger configuration, checkpointing and exactly-once micro-batch processing."""

import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardcast.errors import StreamConfigChangedError, CheckpointMismatchError
from wardcast.session import get_shuffle_partitions
from wardcast.sources.files import join_path, read_json_record, write_record
from wardcast.sources.scratch import cached, short_lived_scratch

CHECKPOINT = "_checkpoint"
OWNER_RECORD = "_stream.json"
RULES_RECORD = "_rules.json"

# Target rows per shuffle partition in a micro-batch. The session's partition count is the minimum.
ROWS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming job.

    Without an ``interval``, such as '1 minute', the job processes all available files and stops.
    When restarted on the same folder, it processes only new files.
    """

    files_per_batch: int | None = None
    interval: str | None = None


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a ``read`` function that returns its current result."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drained(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.read()


def record_or_validate_settings(
    spark: SparkSession, folder: str, **rules: object
) -> None:
    """Record the settings that a job's tables depend on, or raise if they differ from those of an earlier run.

    Input is never reprocessed, so continuing would mix results computed with different settings.
    """
    settings_path = join_path(folder, RULES_RECORD)
    requested = json.loads(json.dumps(rules, default=asdict))
    if (recorded := read_json_record(spark, settings_path)) is None:
        write_record(spark, settings_path, requested)
    elif changed_keys := sorted(
        name
        for name in requested | recorded
        if requested.get(name) != recorded.get(name)
    ):
        raise StreamConfigChangedError(
            f"the tables in {folder} were filled with other {', '.join(changed_keys)}; start in a new folder"
        )


@contextmanager
def _scoped_shuffle_partitions(n_rows: int, of_stream: SparkSession) -> Iterator[None]:
    """Temporarily scale shuffle partitions for ``n_rows``. Each stream has its own session, so other jobs are unaffected."""
    original_partitions = get_shuffle_partitions(of_stream)
    of_stream.conf.set(
        "spark.sql.shuffle.partitions",
        max(original_partitions, math.ceil(n_rows / ROWS_PER_PARTITION)),
    )
    try:
        yield
    finally:
        of_stream.conf.set("spark.sql.shuffle.partitions", original_partitions)


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    pace: Pace,
    process_batch: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch of new or updated rows and its load ID.

    After a restart, Spark replays the unfinished batch with the same ID, which the target tables use to make writes
    idempotent. IDs are unique only within a checkpoint, so tables written under another checkpoint are rejected.
    """
    spark = stream_df.sparkSession
    checkpoint_path = join_path(folder, CHECKPOINT)
    owner_path = join_path(folder, OWNER_RECORD)
    owner_metadata = read_json_record(spark, owner_path)
    checkpoint_metadata = read_json_record(
        spark, join_path(checkpoint_path, "metadata")
    )
    if owner_metadata and owner_metadata != checkpoint_metadata:
        raise CheckpointMismatchError(
            f"the tables in {folder} were filled under another checkpoint; start in a new folder"
        )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if read_json_record(spark, owner_path) is None:
            write_record(
                spark,
                owner_path,
                read_json_record(spark, join_path(checkpoint_path, "metadata")),
            )
        # Preserve the batch's partitioning and scale its shuffles, so that a backlog produces more tasks rather than larger ones.
        with short_lived_scratch(spark), cached(batch_df) as cached_df:
            # Streaming state is committed only if the batch is fully computed, which an already applied load would skip.
            n_rows = cached_df.count()
            with _scoped_shuffle_partitions(n_rows, cached_df.sparkSession):
                process_batch(cached_df, f"batch_{batch_id}")

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()
