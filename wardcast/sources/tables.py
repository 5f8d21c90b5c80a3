"""Batch and streaming readers for source tables stored in a folder or a catalog database."""

import posixpath
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from wardcast.errors import MissingTableError, SizeLimitExceededError
from wardcast.functions.sql import literal_list
from wardcast.session import get_total_cores
from wardcast.sources.files import join_path, current
from wardcast.sources.schemas import (
    Schema,
    conform_to_schema,
    to_ddl,
    get_required_schema,
)

NOT_FOUND_ERROR_CLASSES = (
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
)
BATCH_BYTES_PER_CORE = 256 << 20


@dataclass(frozen=True)
class SourceTables:
    """Reader for the input tables at ``location``.

    With ``format`` 'parquet' or 'orc', table NAME is the file or folder ``location/NAME.format``.
    With 'catalog', it is the table ``location.NAME``.
    """

    spark: SparkSession
    location: str
    format: str = "parquet"

    def read(self, table: str, *extra_columns: str) -> DataFrame:
        """Read the required columns of ``table``, plus ``extra_columns``, cast to their declared types."""
        return conform_to_schema(
            self._open(table), get_required_schema(table, *extra_columns), table
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the required columns of ``table`` as a stream that processes each file once.

        Unless ``files_per_batch`` is given, a backlog is split into micro-batches sized by the cluster's core count.
        """
        if files_per_batch:
            reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = self.spark.readStream.option(
                "maxBytesPerTrigger", get_total_cores(self.spark) * BATCH_BYTES_PER_CORE
            )
        source_schema = self._open(table).schema
        if self.format == "catalog":
            stream_df = reader.table(f"{self.location}.{table}")
        else:
            # The file stream source accepts a single file only if its path is a glob pattern.
            folder, name = posixpath.split(self._path(table))
            stream_df = reader.load(
                join_path(folder, f"{{{name}}}"), self.format, source_schema
            )
        return conform_to_schema(stream_df, get_required_schema(table), table)

    def _path(self, table: str) -> str:
        return current(self.spark, join_path(self.location, f"{table}.{self.format}"))

    def _open(self, table: str) -> DataFrame:
        try:
            if self.format == "catalog":
                return self.spark.table(f"{self.location}.{table}")
            return self.spark.read.load(self._path(table), self.format)
        except AnalysisException as error:
            if error.getCondition() in NOT_FOUND_ERROR_CLASSES:
                raise MissingTableError(
                    f"table '{table}' is missing from {self.location}"
                ) from error
            raise


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small table to the driver. Raises rather than truncating if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise SizeLimitExceededError(f"there are more than {max_rows:,} {description}")
    return rows


def create_small_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literal rows. Columns missing from a row are null."""
    structs = ", ".join(
        f"struct({literal_list(row.get(column) for column in schema)})" for row in rows
    )
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS ARRAY<STRUCT<{to_ddl(schema)}>>))"
    )
