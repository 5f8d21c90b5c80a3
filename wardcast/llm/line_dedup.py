"""Line-level deduplication: keep long boilerplate lines shared by many documents in only one of them.

Only hashes and positions are sorted, and only bitmaps are joined back. Everything here runs in the JVM.
"""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    bitwise_not,
    broadcast,
    coalesce,
    dense_rank,
    desc_nulls_last,
    first,
    get,
    getbit,
    lit,
    shiftright,
    size,
    split,
    when,
)

from wardcast.functions.sql import literal, summarize
from wardcast.llm.corpus import ROW_KEY, ascii_lower, join_findings
from wardcast.operators.joins import estimate_salt_counts, salt_count_expr
from wardcast.sources.scratch import materialize

MIN_LENGTH = 40
MIN_DOCUMENTS = 5

# A 128-bit hash makes collisions negligible, even across a trillion lines.
HASH_COLUMNS = ("hash_high", "hash_low")


def _extract_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the hash, document key and position of every trimmed line of at least ``min_length`` characters."""
    return (
        docs.selectExpr(f"{ROW_KEY} AS row_key", "split(text, '\\n') AS lines")
        .selectExpr("row_key", "posexplode_outer(lines) AS (position, line)")
        .selectExpr(
            "row_key", "position", f"btrim(line, {literal(string.whitespace)}) AS line"
        )
        .where(f"length(line) >= {min_length}")
        .selectExpr("row_key", "position", f"{ascii_lower('line')} AS line")
        .selectExpr(
            "xxhash64(line) AS hash_high",
            "xxhash64(1, line) AS hash_low",
            "row_key.*",
            "position",
        )
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Return the occurrences of each shared line, except those in the document with the largest id.

    Skewed hashes are salted by document id so that they span several range partitions. A window sees only
    one salt bucket, so totals across buckets come from an aggregate with one row per skewed hash.
    """
    salt_count = salt_count_expr(
        "hash_high", estimate_salt_counts(occurrences, "hash_high")
    )
    skewed_hash_stats = summarize(
        occurrences.where(f"{salt_count} > 1"),
        HASH_COLUMNS,
        "max(doc_id) AS keeper",
        "count(DISTINCT array(doc_id)) AS documents",
    )
    partition_cols = [*HASH_COLUMNS, "slice"]
    doc_id_desc = desc_nulls_last("doc_id")
    window_spec = Window.partitionBy(*partition_cols).orderBy(doc_id_desc)
    return (
        occurrences.selectExpr("*", f"pmod(xxhash64(doc_id), {salt_count}) AS slice")
        .repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, doc_id_desc, "position")
        .withColumns(
            {
                "first_id": first("doc_id").over(window_spec),
                "nth": dense_rank().over(window_spec),
            }
        )
        .withColumn("in_slice", F.max("nth").over(Window.partitionBy(*partition_cols)))
        .join(broadcast(skewed_hash_stats), list(HASH_COLUMNS), "left")
        .where(
            f"coalesce(documents, in_slice) >= {min_documents} AND NOT doc_id <=> coalesce(keeper, first_id)"
        )
    )


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``row_key`` and a compressed bitmap, ``keep``, for each document that has lines to drop.

    Line ``n`` is kept if bit ``n % 64`` of ``keep[n / 64]`` is set. Words with all bits set are omitted, and
    the rest are sorted by index.
    """
    duplicates = _find_duplicate_occurrences(
        materialize(_extract_line_occurrences(docs, min_length)), min_documents
    )
    bit_positions = duplicates.selectExpr(
        "struct(doc_id, text_hash) AS row_key",
        "shiftright(position, 6) AS word",
        "position",
    )
    bitmap_words = summarize(
        bit_positions,
        ["row_key", "word"],
        "~bit_or(shiftleft(1L, position % 64)) AS bits",
    )
    bitmap_expr = (
        "map_from_entries(sort_array(collect_list(struct(word, bits)))) AS keep"
    )
    return materialize(summarize(bitmap_words, ["row_key"], bitmap_expr))


def _decompress_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Expand ``keep`` into a dense array up to the last stored word, to avoid a linear map lookup per line."""
    gap_expr = "entry.key - coalesce(get(entries, nth - 1).key + 1, 0)"
    dense_expr = f"flatten(transform(entries, (entry, nth) -> array_append(array_repeat(-1L, {gap_expr}), entry.value)))"
    return bitmaps.selectExpr("row_key", "map_entries(keep) AS entries").selectExpr(
        "row_key", f"{dense_expr} AS keep"
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, with_counts: bool = True
) -> DataFrame:
    """Filter each document's lines by its bitmap. ``with_counts`` adds ``n_lines`` (original count) and ``n_dropped``."""
    bitmaps = _decompress_bitmaps(bitmaps)
    keep_mask, text = bitmaps["keep"], docs["text"]
    lines = split(coalesce(text, lit("")), "\n")
    kept_lines = F.filter(
        lines,
        lambda _, i: getbit(coalesce(get(keep_mask, shiftright(i, 6)), lit(-1)), i % 64)
        == 1,
    )
    n_dropped = aggregate(
        keep_mask, lit(0), lambda acc, bits: acc + bit_count(bitwise_not(bits))
    )
    count_cols = {
        "n_lines": size(lines).cast("bigint"),
        "n_dropped": coalesce(n_dropped, lit(0)).cast("bigint"),
    }
    output_cols = {
        "text": when(keep_mask.isNull(), text).otherwise(array_join(kept_lines, "\n")),
        **(count_cols if with_counts else {}),
    }
    return (
        join_findings(docs, bitmaps, "left")
        .withColumns(output_cols)
        .drop(keep_mask, bitmaps["row_key"])
    )


def dedup_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    with_counts: bool = True,
) -> DataFrame:
    """Deduplicate shared lines, keeping each only in the document with the largest id that contains it.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line is shared if its
    normalized form has at least ``min_length`` code points and occurs in at least ``min_documents`` documents.

    Every row is returned, regardless of length. Null or empty text counts as one empty line and is left
    unchanged. Rows with the same id count as one document, as do all rows with a null id, which sorts lowest.
    """
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_length, min_documents), with_counts
    )
