"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """row_key text_hash keep lines line position score predicted fingerprint leads spans matches
    n_words n_lines n_bytes block ids start host path rule label row""".split()
WORDS = [
    prefix + suffix
    for prefix in ("ba", "ke", "mí", "no", "su", "Tö")
    for suffix in ("l", "ran", "ste", "x", "vo")
]


def make_documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, with extra columns named like the operators' internal ones."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string").repartition(
            partitions
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=n_words))


def edge_case_rows(text: str) -> list[tuple]:
    """Return edge cases based on ``text``: null and empty texts, null ids, a duplicate row and a duplicate id."""
    blank_rows = [(900, None), (901, ""), (902, " \t\n"), (None, None)]
    return [
        *blank_rows,
        (None, text),
        (None, text),
        (903, text),
        (903, text),
        (903, "😀 " + text),
        (-5, "é"),
    ]


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in the same order as ``collect_sorted``, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def uses_python_worker(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
