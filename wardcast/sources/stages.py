"""Stage tables: intermediate Parquet tables that pass results from one job to the next."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardcast.errors import (
    MissingWindowMetadataError,
    MissingTableError,
    WindowMismatchError,
)
from wardcast.sources import files
from wardcast.sources.buckets import BucketSpec, read_bucketed, write_bucketed
from wardcast.sources.scratch import new_scratch_path

STAGE_METADATA_FILE = "_stamp.json"


def require_matching_window(
    metadata: dict | None, expected_hours: int, dataset_name: str
) -> None:
    """Raise unless ``metadata`` shows that the dataset was extracted with the expected observation window."""
    recorded_hours = (metadata or {}).get("observation_window_hours")
    if recorded_hours is None:
        raise MissingWindowMetadataError(
            f"{dataset_name}: no observation window is on record; extract again"
        )
    if recorded_hours != expected_hours:
        raise WindowMismatchError(
            f"{dataset_name}: cut with a {recorded_hours}-hour window, but {expected_hours} hours are wanted"
        )


@dataclass(frozen=True)
class StageStore:
    """A folder of named stage tables.

    Each table version is a plain Parquet folder with a JSON metadata file that is written after the data.
    A table without metadata is incomplete and is never read. ``start`` is the attempt number of a run
    that may have been restarted; it is recorded in every table's metadata.
    """

    spark: SparkSession
    folder: str
    start: int = 1

    def path(self, name: str) -> str:
        """Return the path of the table or file ``name``."""
        return files.join_path(self.folder, name)

    def current(self, name: str) -> str:
        """Return the path of the published version of ``name``."""
        return files.current(self.spark, self.path(name))

    def below(self, name: str) -> "StageStore":
        """Return a store rooted at the subfolder ``name``."""
        return replace(self, folder=self.current(name))

    @contextmanager
    def replacing(self, name: str) -> Iterator["StageStore"]:
        """Yield an empty store that replaces the entire subfolder ``name`` if the block succeeds."""
        with files.replacing(self.spark, self.path(name)) as staging_path:
            yield replace(self, folder=staging_path)

    @contextmanager
    def draft(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        **metadata,
    ) -> Iterator[DataFrame]:
        """Write a draft table and yield it for validation; it replaces the table ``name`` only if the block succeeds."""
        layout = {
            "schema": rows.schema.jsonValue(),
            "partitioned_by": list(partition_by),
            "bucketed_by": buckets,
        }
        with files.replacing(self.spark, self.path(name)) as staging_path:
            if buckets:
                write_bucketed(rows, staging_path, buckets, partition_by)
            else:
                rows.write.parquet(staging_path, partitionBy=list(partition_by) or None)
            yield self._scan(staging_path, layout)
            files.write_record(
                self.spark,
                files.join_path(staging_path, STAGE_METADATA_FILE),
                {"start": self.start, **metadata, **layout},
            )

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        **metadata,
    ) -> DataFrame:
        """Overwrite the table ``name``, record the given metadata, and return the stored table.

        Tables with the same ``buckets`` can be joined on the bucket column without a shuffle.
        """
        with self.draft(name, rows, partition_by, buckets, **metadata) as stored_df:
            return stored_df

    def report(self, name: str, metrics: dict) -> None:
        """Write a job's summary metrics to ``reports/NAME.json``."""
        files.write_record(
            self.spark, files.join_path(self.folder, "reports", f"{name}.json"), metrics
        )

    def stamp(self, name: str) -> dict | None:
        """Return the table's metadata, or None if the table is missing or incomplete."""
        return files.read_json_record(
            self.spark, files.join_path(self.current(name), STAGE_METADATA_FILE)
        )

    def was_begun(self, name: str) -> bool:
        """Return whether any output exists for the table, complete or not."""
        return files.exists(self.spark, self.path(name)) and bool(
            files.list_folder(self.spark, self.path(name))
        )

    def read(self, name: str, observation_hours: int | None = None) -> DataFrame:
        """Read a completed table. If ``observation_hours`` is given, it must match the window in the metadata."""
        location = self.current(name)
        metadata = files.read_json_record(
            self.spark, files.join_path(location, STAGE_METADATA_FILE)
        )
        if observation_hours is not None and (metadata or self.was_begun(name)):
            require_matching_window(metadata, observation_hours, f"table '{name}'")
        if metadata is None:
            raise MissingTableError(
                f"table '{name}' is missing or unfinished in {self.folder}"
            )
        return self._scan(location, metadata)

    def _scan(self, location: str, layout: dict) -> DataFrame:
        schema = StructType.fromJson(layout["schema"])
        if bucketed_by := layout.get("bucketed_by"):
            df = read_bucketed(
                self.spark,
                location,
                schema,
                BucketSpec(*bucketed_by),
                layout["partitioned_by"],
            )
        else:
            df = self.spark.read.schema(schema).parquet(location)
        return df if df.columns == schema.names else df.select(*schema.names)


def new_store(spark: SparkSession, prefix: str) -> StageStore:
    """Create an empty store under the shared scratch root."""
    return StageStore(spark, new_scratch_path(spark, prefix))
