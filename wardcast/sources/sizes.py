"""DataFrame size estimation. PySpark has no API for Spark's size statistics, so they are read from the JVM."""

import math

from pyspark.sql import DataFrame

from wardcast.functions.sql import quoted


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if auto-broadcast is disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast_by_stats(df: DataFrame) -> bool:
    """Return whether plan statistics alone, such as file sizes, put ``df`` within the broadcast threshold."""
    return int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= get_broadcast_threshold(df)


def estimate_max_bytes(df: DataFrame) -> float:
    """Estimate an upper bound on the size in bytes of a DataFrame of numeric, datetime and string columns.

    Returns infinity if auto-broadcast is disabled, and the broadcast threshold if plan statistics are within it.
    Otherwise the size is measured from the data, because statistics greatly overestimate it after a join.
    """
    threshold = get_broadcast_threshold(df)
    if threshold < 0 or fits_broadcast_by_stats(df):
        return math.inf if threshold < 0 else threshold
    string_size_exprs = (
        f"coalesce(octet_length({quoted(column)}), 0)"
        for column, dtype in df.dtypes
        if dtype == "string"
    )
    row_size_expr = " + ".join(
        [f"{df._jdf.schema().defaultSize()}L", *string_size_exprs]
    )
    return df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame of numeric, datetime and string columns is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_max_bytes(df) <= get_broadcast_threshold(df)
