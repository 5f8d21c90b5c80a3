"""Column-level profiling for reconciling an ingested table with its source."""

from pyspark.sql import DataFrame

from wardcast.functions.sql import array_literal, quoted, summarize
from wardcast.sources.tables import create_small_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, non-null and exact distinct counts per column, plus total code points for string columns.

    The table is unpivoted into one value column per data type, so all columns are profiled in a single scan
    and each keeps the equality semantics of its type.
    """
    dtypes = [dtype for _, dtype in df.dtypes]
    cols_by_type = {dtype: f"slot_{i}" for i, dtype in enumerate(dict.fromkeys(dtypes))}
    stack_args = ", ".join(
        f"{i}, "
        + ", ".join(
            quoted(column) if target_type == dtype else f"CAST(NULL AS {target_type})"
            for target_type in cols_by_type
        )
        for i, (column, dtype) in enumerate(df.dtypes)
    )
    group_cols = ["position", *cols_by_type.values()]
    counts_df = summarize(
        df.selectExpr(
            f"stack({len(dtypes)}, {stack_args}) AS ({', '.join(group_cols)})"
        ),
        group_cols,
        "count(*) AS n",
    )
    is_present = " OR ".join(
        f"{value_col} IS NOT NULL" for value_col in cols_by_type.values()
    )
    positions_df = create_small_df(
        df.sparkSession,
        {"position": "int"},
        [{"position": i} for i in range(len(dtypes))],
    )
    return summarize(
        counts_df.unionByName(positions_df, allowMissingColumns=True),
        ["position"],
        f"{array_literal(df.columns, 'string')}[position] AS column_name",
        "coalesce(sum(n), 0) AS n_rows",
        f"sum(IF({is_present}, n, 0)) AS n_present",
        f"count_if({is_present}) AS n_distinct",
        f"""IF({array_literal(dtypes, "string")}[position] = 'string',
            coalesce(sum(n * length({cols_by_type.get("string", "''")})), 0), NULL) AS total_chars""",
    ).drop("position")
