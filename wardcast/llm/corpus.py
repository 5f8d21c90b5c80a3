"""Shared operator helpers: reading a corpus, building row keys, and joining per-row results back to documents."""

import pickle
import string
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, struct, xxhash64

from wardcast.sources.files import join_path
from wardcast.sources.sizes import fits_broadcast_by_stats

# Join key that distinguishes rows even with null or duplicate ids. Rows with the same id and text get the same results.
ROW_KEY = "named_struct('doc_id', CAST(doc_id AS BIGINT), 'text_hash', xxhash64(text))"

# Pass text to tasks as binary so that malformed UTF-8 cannot fail them.
ID_AND_BYTES_EXPRS = (
    "CAST(doc_id AS BIGINT) AS doc_id",
    "CAST(text AS BINARY) AS text",
)

# Bytes of text that a task processes per batch.
WORK_BATCH_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``name.parquet`` from ``folder``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def select_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select the ROW_KEY fields, ``doc_id`` and ``text_hash``, and ``text`` cast to binary."""
    return docs.selectExpr(
        f"{ROW_KEY} AS row_key", "CAST(text AS BINARY) AS text"
    ).select("row_key.*", "text")


def ascii_lower(text: str) -> str:
    """Build a SQL expression that lowercases only the ASCII letters A-Z in ``text``."""
    translate_expr = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    # Fast path: when every character is a single byte, lower() is equivalent and many times faster.
    return f"IF(length({text}) = octet_length({text}), lower({text}), {translate_expr})"


def with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Hint a materialized table as the build side of a hash join: broadcast if its files are small, else shuffled."""
    return broadcast(df) if fits_broadcast_by_stats(df) else df.hint("shuffle_hash")


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str, rare: bool = False
) -> DataFrame:
    """Join documents to materialized ``findings`` on ``row_key``, using a hash join to avoid sorting the texts.

    Findings normally grow with the corpus, so a shuffle hash join is used regardless of size. Set ``rare`` for
    findings that can stay small even for a very large corpus; these are broadcast if their files are small.
    """
    row_key = struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )
    build_side = (
        with_hash_join_hint(findings) if rare else findings.hint("shuffle_hash")
    )
    return docs.join(build_side, row_key == findings["row_key"], how)


class _PickleByValue:
    def __init__(self, value: Any):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size object, pickling its class by value so that executors do not need it installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
