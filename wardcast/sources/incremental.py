"""Parquet tables with exactly-once incremental loads.

Each load is written to its own folder and becomes visible only once its commit record exists. A failed
job therefore leaves the table unchanged, and a replayed load is detected by its id and skipped.
A table supports one writer at a time, which never needs to read the full commit log.
"""

import hashlib
import math
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from copy import copy
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from wardcast.functions.sql import summarize
from wardcast.session import get_shuffle_partitions
from wardcast.sources import files
from wardcast.sources.schemas import Schema, conform_to_schema, to_ddl
from wardcast.sources.scratch import materialize
from wardcast.sources.tables import create_small_df

MAX_LAYERS = 16
BUCKET_BYTES = 64 << 20
BUCKET_COLUMN = "key_bucket"


class AppendTable:
    """An append-only table with idempotent loads."""

    def __init__(self, spark: SparkSession, folder: str, schema: Schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._loads = files.RecordLog(spark, files.join_path(folder, "_loads"))

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this id has been committed."""
        marker = files.read_json_record(self.spark, self._claim(load_id))
        return (
            marker is not None
            and (self._loads.get(marker["number"]) or {}).get("load_id") == load_id
        )

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append ``df``, unless this load has already been committed."""
        if not self.has_load(load_id):
            self._commit(conform_to_schema(df, self.schema, "the load"), load_id)

    def read(self) -> DataFrame:
        """Return the rows of all committed loads."""
        return self._scan([commit["folder"] for commit in self._loads])

    def _claim(self, load_id: str) -> str:
        """Return the path of the marker file that records a load's intended commit number."""
        return files.join_path(
            self.folder,
            "_load_ids",
            f"{hashlib.sha256(load_id.encode()).hexdigest()}.json",
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *(files.join_path(self.folder, name) for name in folders)
        )

    def _store(self, df: DataFrame, folder: str) -> dict:
        """Write a load's data files and return the metadata for its commit record."""
        df.write.parquet(files.join_path(self.folder, folder))
        return {}

    def _new_folder(self) -> str:
        return f"{len(self._loads):09d}-{uuid.uuid4().hex[:12]}"

    def _commit(self, df: DataFrame, load_id: str) -> None:
        folder = self._new_folder()
        metadata = self._store(df, folder)
        files.write_record(
            self.spark, self._claim(load_id), {"number": len(self._loads)}
        )
        self._loads.append({"load_id": load_id, "folder": folder, **metadata})


class TableSnapshot(NamedTuple):
    """The file layout of a keyed table at a point in time.

    ``layers`` maps each folder, oldest first, to its active buckets, and ``bucket_sizes`` maps it to its mean bucket
    size in bytes. ``copy_of`` is the fingerprint of the source data if the table is an unmodified copy of it.
    """

    n_buckets: int
    layers: Mapping[str, Sequence[int]] = {}
    bucket_sizes: Mapping[str, float] = {}
    copy_of: str | None = None

    @property
    def n_bytes(self) -> float:
        """The estimated size of a full scan in bytes, including superseded rows."""
        return sum(
            len(active) * self.bucket_sizes.get(folder, 0)
            for folder, active in self.layers.items()
        )

    def without(self, buckets: Collection[int]) -> Self:
        """Return a snapshot with the rewritten ``buckets`` removed from every layer."""
        remaining = {
            folder: [bucket for bucket in active if bucket not in buckets]
            for folder, active in self.layers.items()
        }
        sizes = {
            folder: size
            for folder, size in self.bucket_sizes.items()
            if remaining[folder]
        }
        return TableSnapshot(
            self.n_buckets,
            {folder: active for folder, active in remaining.items() if active},
            sizes,
        )

    def with_layer(self, folder: str, buckets: Sequence[int], n_bytes: int) -> Self:
        """Return a snapshot with ``folder`` added as the newest layer, unless it has no buckets."""
        if not buckets:
            return self
        sizes = {**self.bucket_sizes, folder: n_bytes / len(buckets)}
        return self._replace(
            layers={**self.layers, folder: buckets}, bucket_sizes=sizes
        )


def compute_fingerprint(df: DataFrame, key: Sequence[str] = ()) -> str:
    """Return a hash of the data, schema and key that is independent of row order."""
    # xxhash64 skips nulls, so also hash each column's null flag.
    row_hash = xxhash64("*", *(df[i].isNull() for i in range(len(df.columns))))
    totals = df.select(count("*"), F.sum(row_hash.cast("decimal(38)"))).first()
    return hashlib.sha256(
        repr([df.dtypes, list(key), *map(str, totals)]).encode()
    ).hexdigest()


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, updated by upserts.

    Rows are hash-bucketed by the first key column. Each load adds a layer to the buckets it touches, and a lookup
    reads only the buckets of its keys. A bucket that reaches ``max_layers`` is compacted during the next load.

    A table starts with one bucket per shuffle partition. When the average bucket exceeds ``bucket_bytes``, the table
    is rebucketed into buckets of half that size. Lookup cost per key therefore stays constant as the table grows,
    and the total data rewritten is a small multiple of the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        key: Sequence[str],
        max_layers: int = MAX_LAYERS,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        super().__init__(spark, folder, schema)
        self.key = list(key)
        self.max_layers = max_layers
        self.bucket_bytes = bucket_bytes

    @classmethod
    def index_of(cls, df: DataFrame, folder: str, *key: str) -> Self:
        """Build an indexed copy of ``df`` in ``folder`` that supports key lookups without a full scan.

        An existing copy with the same fingerprint is reused. Any other copy is superseded.
        """
        index = cls(df.sparkSession, folder, dict(df.dtypes), key)
        fingerprint = compute_fingerprint(df, key)
        if (snapshot := index.layout()).copy_of != fingerprint:
            index._replace(df, TableSnapshot(snapshot.n_buckets, copy_of=fingerprint))
        index._grow()
        return index

    def upsert(self, updates_df: DataFrame, load_id: str) -> None:
        """Upsert ``updates_df``, unless this load has already been committed. Keys must be unique and non-null."""
        self.append(updates_df, load_id)
        self._grow()

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df`` in a single commit. Earlier load ids still count as committed."""
        self._replace(
            conform_to_schema(df, self.schema, "the load"),
            TableSnapshot(self.layout().n_buckets),
        )
        self._grow()

    def accumulate(
        self, batch_df: DataFrame, aggregates: Sequence[str], load_id: str
    ) -> None:
        """Aggregate ``batch_df`` with the existing rows for its keys and upsert. ``batch_df`` is read several times."""
        if not self.has_load(load_id):
            existing_df = self.lookup(batch_df).join(batch_df, self.key, "left_semi")
            self.upsert(
                summarize(batch_df.unionByName(existing_df), self.key, *aggregates),
                load_id,
            )

    def layout(self) -> TableSnapshot:
        """Return the current snapshot. Readers fetch it once, which isolates them from concurrent commits."""
        record = self._loads.last() or {"n_buckets": get_shuffle_partitions(self.spark)}
        return TableSnapshot(
            **{
                field: record[field]
                for field in TableSnapshot._fields
                if field in record
            }
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot = self.layout()
        return self._overlay(self._layers(snapshot, range(snapshot.n_buckets)))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows that match ``keys_df`` on the first key column.

        Rows are read in the session of ``keys_df``, so downstream shuffles are sized for that DataFrame.
        """
        if not (snapshot := self.layout()).layers:
            return self._scan([])
        distinct_keys_df = materialize(keys_df.select(self.key[0]).distinct())
        buckets = {
            bucket
            for (bucket,) in distinct_keys_df.selectExpr(self._bucket(snapshot))
            .distinct()
            .collect()
        }
        table = copy(self)
        table.spark = keys_df.sparkSession
        return self._overlay(
            [
                df.join(distinct_keys_df, self.key[0], "left_semi")
                for df in table._layers(snapshot, buckets)
            ]
        )

    def superseded_folders(self) -> list[str]:
        """List the folders whose buckets have all been rewritten, for the site's retention job to expire."""
        commits = list(self._loads)
        return [
            files.join_path(self.folder, commit["folder"])
            for commit in commits
            if commit["folder"] not in commits[-1]["layers"]
        ]

    def _bucket(self, snapshot: TableSnapshot) -> str:
        key_column = self.key[0]
        return f"pmod(xxhash64(CAST({key_column} AS {self.schema[key_column]})), {snapshot.n_buckets}) AS {BUCKET_COLUMN}"

    def _layers(
        self, snapshot: TableSnapshot, buckets: Collection[int]
    ) -> list[DataFrame]:
        paths_per_layer = (
            [
                f"{folder}/{BUCKET_COLUMN}={bucket}"
                for bucket in active
                if bucket in buckets
            ]
            for folder, active in snapshot.layers.items()
        )
        return [self._scan(paths) for paths in paths_per_layer if paths]

    def _overlay(self, layers: list[DataFrame]) -> DataFrame:
        """Merge layers, keeping the row from the newest layer for each key."""
        if len(layers) < 2:
            return (layers[0] if layers else self._scan([])).select(*self.schema)
        union_df = reduce(
            DataFrame.union,
            (df.selectExpr("*", f"{i} AS _layer") for i, df in enumerate(layers)),
        )
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _layer DESC) AS _age"
        return (
            union_df.selectExpr("*", row_number_expr)
            .where("_age = 1")
            .select(*self.schema)
        )

    def _write_layer(
        self, df: DataFrame, folder: str, base_snapshot: TableSnapshot
    ) -> TableSnapshot:
        location = files.join_path(self.folder, folder)
        df.selectExpr("*", self._bucket(base_snapshot)).hint(
            "rebalance", BUCKET_COLUMN
        ).write.parquet(location, partitionBy=BUCKET_COLUMN)
        partition_specs = (
            name.partition("=") for name in files.list_folder(self.spark, location)
        )
        buckets = sorted(
            int(bucket)
            for column, _, bucket in partition_specs
            if column == BUCKET_COLUMN
        )
        return base_snapshot.with_layer(
            folder, buckets, files.get_folder_size(self.spark, location)
        )

    def _store(self, df: DataFrame, folder: str) -> dict:
        snapshot = self.layout()
        layer_counts = Counter(
            bucket for active in snapshot.layers.values() for bucket in active
        )
        buckets_to_compact = {
            bucket
            for bucket, n_layers in layer_counts.items()
            if n_layers >= self.max_layers
        }
        merged_df = self._overlay([*self._layers(snapshot, buckets_to_compact), df])
        return self._write_layer(
            merged_df, folder, snapshot.without(buckets_to_compact)
        )._asdict()

    def _replace(self, df: DataFrame, empty_snapshot: TableSnapshot) -> None:
        folder = self._new_folder()
        self._loads.append(
            {
                "folder": folder,
                **self._write_layer(df, folder, empty_snapshot)._asdict(),
            }
        )

    def _grow(self) -> None:
        snapshot = self.layout()
        if snapshot.n_bytes > snapshot.n_buckets * self.bucket_bytes:
            n_buckets = math.ceil(2 * snapshot.n_bytes / self.bucket_bytes)
            self._replace(
                self.read(), TableSnapshot(n_buckets, copy_of=snapshot.copy_of)
            )
