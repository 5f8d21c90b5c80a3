"""Shared test helpers for building small tables and comparing results with reference SQL."""

import io
import os
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardcast.sources.schemas import SCHEMAS, TREE_NODES_TYPE

BASE_TIME = datetime(2024, 1, 1)
NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "cover": pa.float64(),
        "leaf_value": pa.float64(),
    }
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    TREE_NODES_TYPE: pa.list_(NODE_TYPE),
}


def get_data_folder(scale_factor: str) -> str:
    """Return the folder of the shared test tables for a scale factor such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after the start of 2024."""
    return BASE_TIME + timedelta(hours=hours)


def make_arrow_table(schema: dict[str, str], rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing keys and omitted trailing values become null."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {column: ARROW_TYPES[data_type] for column, data_type in schema.items()}
        ),
    )


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema such as 'stay_id bigint, probability double'."""
    return spark.createDataFrame(
        make_arrow_table(dict(column.split() for column in schema.split(",")), rows),
        schema,
    )


def write_tables(folder: Path, **tables) -> str:
    """Write every source table to ``folder`` as Parquet. Tables not passed in are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [
        tuple(row[column] for column in columns) if columns else tuple(row)
        for row in df.collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query over the source tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(non_float_columns + rounded_columns)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles may differ by ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} are expected"
    for name, actual_values, expected_values in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        assert actual_values.is_null().equals(
            expected_values.is_null()
        ), f"nulls differ in {name}"
        actual_values = actual_values.drop_null().to_numpy()
        expected_values = expected_values.drop_null().to_numpy()
        if actual_values.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)


def pairwise_auc(scores, labels) -> float:
    """Return the ROC AUC: the fraction of positive-negative pairs where the positive scores higher. Ties count half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return doubled_ranks.mean() / (2 * len(negatives))


def count_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call ``func`` and return the number of Spark jobs it starts from any of its threads."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]
