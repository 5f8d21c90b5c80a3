"""Reshard a corpus of Parquet files with minimal data movement.

A corpus consists of data files and a manifest. The manifest lists *blocks* (contiguous row ranges of one file) with
their shard, their position in that shard and the size of each row. Resharding is planned from the manifest alone:

1. A minimum-cost flow determines how many bytes each source shard retains and sends to each target shard.
2. Each shard retains its leading rows. The rest is split into transfers at the nearest document boundaries.
3. Only files with outgoing documents are rewritten, each by the task that reads it. No text is shuffled.
4. A new manifest lists the unchanged and new files, and a small metadata record publishes it. No file is deleted.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain
from typing import Self
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardcast.errors import MissingTableError
from wardcast.functions.sql import summarize
from wardcast.llm.transfers import SiteTopology, Transfer, plan_transfers
from wardcast.operators.ordering import (
    BucketedOrder,
    with_running_totals,
    build_value_order,
    with_rank,
)
from wardcast.sources import files
from wardcast.sources.scratch import materialize
from wardcast.sources.tables import collect_bounded

# Document size is the UTF-8 byte length of its text plus 8 bytes for its id.
SIZE_EXPR = "coalesce(octet_length(document.text), 0) + 8L"

BLOCK_ROWS = 1_024
MAX_SHARDS = 1_000_000

# Maximum files per scan. Each scan is broadcast-joined to the entries for its files.
FILES_AT_ONCE = 50_000

MANIFEST, RECORD_FILE = "manifest", "corpus.json"

# A rewritten file holds one task's rows for one transfer. These columns set its position and partition directory.
PLACEMENT_COLUMNS = ("shard", "from_slot", "split")


def _with_file_location(docs: DataFrame) -> DataFrame:
    """Add file location columns to a scan, nesting the data in a ``document`` struct to avoid name collisions."""
    metadata = docs.metadataColumn("_metadata")
    location = (
        metadata.file_path.alias("path"),
        metadata.row_index.alias("row"),
        metadata.file_block_start.alias("split"),
    )
    return docs.select(struct("*").alias("document"), *location)


def _blocks(located_df: DataFrame, *place: str) -> DataFrame:
    """Aggregate rows into blocks with ``path``, ``first_row``, ordered row ``sizes``, ``n_rows`` and ``n_bytes``."""
    rows = located_df.selectExpr(
        *place,
        "path",
        f"row - row % {BLOCK_ROWS} AS first_row",
        "row",
        f"{SIZE_EXPR} AS size",
    )
    sizes_expr = "sort_array(collect_list(struct(row, size))).size AS sizes"
    return summarize(
        rows,
        rows.columns[:-2],
        sizes_expr,
        "count(*) AS n_rows",
        "sum(size) AS n_bytes",
    )


def _manifest(blocks_df: DataFrame) -> DataFrame:
    """Order blocks by PLACEMENT_COLUMNS and compute their ``first_slot`` and ``first_byte`` within each shard."""
    blocks_df = materialize(blocks_df)
    order = BucketedOrder(
        (*PLACEMENT_COLUMNS[1:], "path", "first_row"),
        build_value_order(blocks_df, "from_slot").bucket,
    )
    cumulative_df = with_running_totals(
        blocks_df, ["shard"], order, {"rows": "n_rows", "bytes": "n_bytes"}
    )
    offset_exprs = (
        "rows_so_far - n_rows AS first_slot",
        "bytes_so_far - n_bytes AS first_byte",
    )
    return cumulative_df.selectExpr(
        "int(shard) AS shard",
        *offset_exprs,
        "path",
        "first_row",
        "sizes",
        "n_rows",
        "n_bytes",
    )


def _create_bigint_df(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(columns)).T), list(columns)
        )
    )


def equal_capacities(n_bytes: int, n_shards: int) -> list[int]:
    """Return shard capacities that sum to ``n_bytes`` and differ by at most one byte."""
    return [(n_bytes + shard) // n_shards for shard in reversed(range(n_shards))]


@dataclass(frozen=True)
class ShardedCorpus:
    """A sharded corpus, described by its ``manifest`` and document ``schema``."""

    manifest: DataFrame
    schema: StructType

    @classmethod
    def of_files(cls, spark: SparkSession, location: str) -> Self:
        """Index a plain Parquet file or directory. Each non-empty file becomes a shard, numbered by descending size."""
        docs = spark.read.option("recursiveFileLookup", True).parquet(location)
        blocks_df = materialize(_blocks(_with_file_location(docs)))
        file_sizes_df = materialize(
            summarize(blocks_df, ["path"], "sum(n_bytes) AS file_bytes")
        )
        order = BucketedOrder(
            ("-file_bytes", "path"),
            build_value_order(file_sizes_df, "-file_bytes").bucket,
        )
        ranked_df = blocks_df.join(with_rank(file_sizes_df, (), order, "rank"), "path")
        assigned_df = ranked_df.selectExpr(
            "*", "rank - 1 AS shard", "first_row AS from_slot", "0L AS split"
        )
        return cls(materialize(_manifest(assigned_df)), docs.schema)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest corpus version that ``reshard`` published in ``folder``."""
        version_dir = files.current(spark, folder)
        if not (
            metadata := files.read_json_record(
                spark, files.join_path(version_dir, RECORD_FILE)
            )
        ):
            raise MissingTableError(f"no sharded corpus is published in {folder}")
        return cls(
            spark.read.parquet(files.join_path(version_dir, MANIFEST)),
            StructType.fromJson(metadata["schema"]),
        )

    def shard_sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        return dict(
            collect_bounded(
                summarize(self.manifest, ["shard"], "sum(n_bytes)"),
                MAX_SHARDS,
                "shards",
            )
        )

    def read(self, shards: Collection[int] | None = None) -> DataFrame:
        """Read each ``document`` as a struct of all its columns, with its ``size``, ``shard`` and contiguous ``slot``.

        If ``shards`` is given, only the files of those shards are opened. Empty shards produce no rows.
        """
        entries_df = (
            self._files()
            if shards is None
            else self._files().where(col("shard").isin(list(shards)))
        )
        columns = (
            "document",
            f"{SIZE_EXPR} AS size",
            "shard",
            "first_slot + row AS slot",
        )
        return reduce(
            DataFrame.union,
            (scan.selectExpr(*columns) for scan in self._scans(entries_df)),
        )

    def changed_files(self) -> DataFrame:
        """Return the ``path`` and ``shard`` of files whose row count, order or sizes no longer match the manifest.

        A corpus references its source files in place, so other writers may modify them. Raises if a file is missing.
        """
        block_columns = "path", "shard", "first_row", "sizes"
        actual_df = reduce(
            DataFrame.union,
            (
                _blocks(scan, "shard").select(*block_columns)
                for scan in self._scans(self._files())
            ),
        )
        counts_df = summarize(
            actual_df.union(self.manifest.select(*block_columns)),
            block_columns,
            "count(*) AS n_sides",
        )
        return counts_df.where("n_sides = 1").select("path", "shard").distinct()

    def reshard(
        self,
        capacities: Sequence[int] | int,
        folder: str,
        topology: SiteTopology = SiteTopology(),
    ) -> Self:
        """Reshard and publish to ``folder``. ``capacities`` is either shard sizes in bytes or a count of equal shards.

        Documents are never split, so a shard can deviate from its planned size by half a document per split point,
        and may be empty next to a very large document. Documents that stay in their shard keep their slots.

        All rows and columns are preserved, including duplicates and rows with null ids. Duplicates are not
        co-located, however many there are. Null text counts as empty. An empty corpus stays empty.
        """
        spark = self.manifest.sparkSession
        sizes = self.shard_sizes()
        if isinstance(capacities, int):
            capacities = equal_capacities(sum(sizes.values()), capacities)
        ranges_df = self._slot_ranges(plan_transfers(sizes, capacities, topology))
        overlapping_df = (
            self._files()
            .join(ranges_df, "shard")
            .where("start < first_slot + n_rows AND end > first_slot")
        )
        route_expr = "struct(end - first_slot AS end_row, target, new_start + greatest(first_slot - start, 0) AS from_slot)"
        agg_exprs = (
            f"sort_array(collect_list({route_expr})) AS routes",
            "any(target != shard) AS loses_rows",
        )
        affected_df = materialize(
            summarize(overlapping_df, ["path"], *agg_exprs).where("loses_rows")
        )

        placement_exprs = (
            "* EXCEPT (first_slot, first_byte)",
            "first_slot AS from_slot",
            "0L AS split",
        )
        unchanged_df = self.manifest.join(affected_df, "path", "left_anti").selectExpr(
            *placement_exprs
        )
        with files.replacing(spark, folder) as staging_dir:
            scans = enumerate(self._scans(affected_df))
            rewritten_dfs = [
                self._rewrite(scan, files.join_path(staging_dir, f"files-{index}"))
                for index, scan in scans
            ]
            _manifest(
                reduce(DataFrame.unionByName, rewritten_dfs, unchanged_df)
            ).write.parquet(files.join_path(staging_dir, MANIFEST))
            files.write_record(
                spark,
                files.join_path(staging_dir, RECORD_FILE),
                {"schema": self.schema.jsonValue()},
            )
        return self.open(spark, folder)

    def _files(self) -> DataFrame:
        return summarize(
            self.manifest,
            ["path", "shard"],
            "min(first_slot) AS first_slot",
            "sum(n_rows) AS n_rows",
        )

    def _scans(self, entries_df: DataFrame) -> Iterator[DataFrame]:
        """Scan files in batches, adding each row's location and file entry. Yields one empty scan if there are none."""
        spark = entries_df.sparkSession
        batches = batched(materialize(entries_df).toLocalIterator(), FILES_AT_ONCE)
        for batch in chain([next(batches, ())], batches):
            docs = spark.read.schema(self.schema).parquet(
                *(unquote(entry.path) for entry in batch)
            )
            entries_table = pa.Table.from_pylist(
                [entry.asDict(True) for entry in batch],
                to_arrow_schema(entries_df.schema),
            )
            yield _with_file_location(docs).join(
                broadcast(spark.createDataFrame(entries_table)), "path"
            )

    def _slots_at(self, cuts: Sequence[tuple[int, int]]) -> dict[tuple[int, int], int]:
        """Map each (shard, byte offset) to the number of documents whose midpoint is at or before that offset."""
        cuts_df = _create_bigint_df(self.manifest.sparkSession, ("shard", "byte"), cuts)
        cut_blocks_df = self.manifest.join(cuts_df, "shard").where(
            "byte > first_byte AND byte <= first_byte + n_bytes"
        )
        slot_expr = """aggregate(
            sizes,
            struct(first_byte AS offset, first_slot AS slot),
            (at, size) -> struct(at.offset + size AS offset, at.slot + int(2 * at.offset + size <= 2 * byte) AS slot),
            at -> at.slot)"""
        return {
            (shard, byte): slot
            for shard, byte, slot in cut_blocks_df.selectExpr(
                "shard", "byte", slot_expr
            ).collect()
        }

    def _slot_ranges(self, transfers: Sequence[Transfer]) -> DataFrame:
        """Return each non-empty transfer's source slot range [``start``, ``end``) and ``new_start`` in its target."""
        transfers = sorted(transfers, key=lambda t: t.source != t.target)
        n_bytes = Counter()
        cuts = []
        for transfer in transfers:
            n_bytes[transfer.source] += transfer.n_bytes
            cuts.append((transfer.source, n_bytes[transfer.source]))
        slots = self._slots_at(cuts)
        rows_sent = Counter()
        rows_received = Counter()
        ranges = []
        for (source, target, _), end in zip(transfers, map(slots.get, cuts)):
            if end > rows_sent[source]:
                ranges.append(
                    (source, rows_sent[source], end, target, rows_received[target])
                )
                rows_received[target] += end - rows_sent[source]
                rows_sent[source] = end
        return _create_bigint_df(
            self.manifest.sparkSession,
            ("shard", "start", "end", "target", "new_start"),
            ranges,
        )

    def _rewrite(self, scan: DataFrame, folder: str) -> DataFrame:
        """Write the scanned rows, partitioned according to their ``routes``, and return the new blocks."""
        suffix = uuid.uuid4().hex[:8]
        partition_columns = [f"{name}_{suffix}" for name in PLACEMENT_COLUMNS]
        routed_df = scan.selectExpr(
            "*", "filter(routes, route -> row < route.end_row)[0] AS route"
        )
        assigned_df = routed_df.select(
            "document", "row", "route.target", "route.from_slot", "split"
        ).toDF("doc", "row", *partition_columns)
        output_df = assigned_df.sortWithinPartitions(*partition_columns, "row").select(
            "doc.*", *partition_columns
        )
        output_df.write.parquet(folder, partitionBy=partition_columns)
        written_df = _with_file_location(
            scan.sparkSession.read.schema(output_df.schema).parquet(folder)
        )
        return _blocks(
            written_df,
            *(
                f"document.{column} AS {name}"
                for column, name in zip(partition_columns, PLACEMENT_COLUMNS)
            ),
        )
