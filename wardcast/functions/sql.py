"""Safe names and literals for SQL expressions, and shorthands for applying such expressions."""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from numbers import Integral

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """A column name that may hold dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """A constant: integers become BIGINT, floats become DOUBLE without loss."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # The dollar sign is escaped because the parser would expand ${...} in plain text.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, Integral):
        return f"{value}L"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def literal_list(values: Iterable) -> str:
    """Constants separated by commas, for ``IN (...)``."""
    return ", ".join(map(literal, values))


def array_literal(values: Iterable, element_type: str) -> str:
    """A constant array, which keeps its type even when it is empty."""
    return f"CAST(array({literal_list(values)}) AS ARRAY<{element_type}>)"


def map_lookup(
    key: str, mapping: Mapping, default: str = "CAST(NULL AS STRING)"
) -> str:
    """The constant that ``mapping`` holds for ``key``, else the expression ``default``."""
    branches = " ".join(
        f"WHEN {literal(code)} THEN {literal(value)}" for code, value in mapping.items()
    )
    return f"CASE {key} {branches} ELSE {default} END" if mapping else default


def rename_by_position(
    frame: DataFrame, renamed: Collection[str]
) -> tuple[DataFrame, list[str]]:
    """``frame`` with the columns in ``renamed`` called after their positions, and those new names.

    Columns that are named after data go through this before they appear in SQL text, because the
    parser expands ${...} even between backticks.
    """
    aliases = {
        column: f"_column_{at}"
        for at, column in enumerate(frame.columns)
        if column in renamed
    }
    return frame.toDF(*(aliases.get(column, column) for column in frame.columns)), list(
        aliases.values()
    )


def summarize(frame: DataFrame, by: Sequence[str], *aggregates: str) -> DataFrame:
    """``groupBy(by).agg(...)`` for aggregates given as SQL text."""
    return frame.groupBy(*by).agg(*map(expr, aggregates))


def union_with_source(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Tables of one schema as one table, whose first column ``name`` says where each row came from."""
    return reduce(
        DataFrame.union,
        (
            rows.selectExpr(f"{literal(key)} AS {name}", "*")
            for key, rows in tables.items()
        ),
    )
