"""Parquet tables bucketed and sorted by a key, so that joins and aggregations on that key avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so each folder is registered as an external table with a name
derived from its path. Dropping the table deletes no files, and the next read registers it again.
"""

import hashlib
import math
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardcast.functions.sql import literal, quoted
from wardcast.sources import files

KEYS_PER_BUCKET = 250_000
MAX_BUCKETS = 65_536


class BucketSpec(NamedTuple):
    """A table's bucketing column and number of buckets."""

    column: str
    number: int

    @classmethod
    def for_keys(cls, column: str, n_keys: int) -> Self:
        """Choose a power-of-two bucket count from the key count alone, so all of a cohort's tables are co-bucketed."""
        return cls(
            column,
            min(
                1 << max(math.ceil(n_keys / KEYS_PER_BUCKET) - 1, 0).bit_length(),
                MAX_BUCKETS,
            ),
        )


def _catalog_table_name(location: str) -> str:
    return f"wardcast_{hashlib.sha256(location.encode()).hexdigest()[:32]}"


def write_bucketed(
    df: DataFrame,
    folder: str,
    bucket_spec: BucketSpec,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to a new folder, with one sorted file per bucket and partition."""
    location = files.qualify_path(df.sparkSession, folder)
    writer = df.repartition(bucket_spec.number, bucket_spec.column).write.bucketBy(
        bucket_spec.number, bucket_spec.column
    )
    writer.sortBy(bucket_spec.column).saveAsTable(
        _catalog_table_name(location),
        "parquet",
        None,
        [*partition_by] or None,
        path=location,
    )


def read_bucketed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    bucket_spec: BucketSpec,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read a table written by ``write_bucketed``, even with a different catalog or after the folder was copied."""
    table_name = _catalog_table_name(location := files.qualify_path(spark, folder))
    if not spark.catalog.tableExists(table_name):
        columns_ddl = ", ".join(
            f"IDENTIFIER({literal(quoted(f.name))}) {f.dataType.simpleString()}"
            for f in schema
        )
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet
            {f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""}
            CLUSTERED BY ({bucket_spec.column}) SORTED BY ({bucket_spec.column}) INTO {bucket_spec.number} BUCKETS
            OPTIONS (path {literal(location)})""")
    if partition_by and spark.sql(f"SHOW PARTITIONS {table_name}").isEmpty():
        spark.catalog.recoverPartitions(table_name)
    return spark.table(table_name)
