"""Declared schemas for all input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardcast.errors import SchemaMismatchError
from wardcast.functions.sql import quoted
from wardcast.functions.time import to_utc_ntz

Schema = Mapping[str, str]

TIMESTAMP_TYPE = "timestamp_ntz"
TREE_NODES_TYPE = "array<struct<feature:string,threshold:double,left_child:int,right_child:int,cover:double,leaf_value:double>>"

RECORD_SCHEMAS: dict[str, Schema] = {
    "patients": {"subject_id": "bigint", "gender": "string", "anchor_age": "bigint"},
    "admissions": {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "admission_type": "string",
        "admittime": TIMESTAMP_TYPE,
        "dischtime": TIMESTAMP_TYPE,
        "deathtime": TIMESTAMP_TYPE,
    },
    "icustays": {
        "stay_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "first_careunit": "string",
        "intime": TIMESTAMP_TYPE,
        "outtime": TIMESTAMP_TYPE,
    },
    "chartevents": {
        "stay_id": "bigint",
        "itemid": "bigint",
        "charttime": TIMESTAMP_TYPE,
        "valuenum": "double",
        "valueuom": "string",
        "storetime": TIMESTAMP_TYPE,
        "remark": "string",
    },
    "labevents": {
        "labevent_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "itemid": "bigint",
        "charttime": TIMESTAMP_TYPE,
        "valuenum": "double",
        "valueuom": "string",
        "storetime": TIMESTAMP_TYPE,
        "remark": "string",
    },
    "inputevents": {
        "stay_id": "bigint",
        "itemid": "bigint",
        "starttime": TIMESTAMP_TYPE,
        "endtime": TIMESTAMP_TYPE,
        "amount": "double",
        "storetime": TIMESTAMP_TYPE,
    },
    "procedureevents": {
        "stay_id": "bigint",
        "itemid": "bigint",
        "starttime": TIMESTAMP_TYPE,
        "endtime": TIMESTAMP_TYPE,
        "storetime": TIMESTAMP_TYPE,
    },
    "d_items": {"itemid": "bigint", "label": "string", "linksto": "string"},
}

SCHEMAS: dict[str, Schema] = {
    **RECORD_SCHEMAS,
    "signal_specs": {
        "itemid": "bigint",
        "linksto": "string",
        "feature_name": "string",
        "low": "double",
        "high": "double",
        "unit": "string",
    },
    "risk_scores": {
        "stay_id": "bigint",
        "model_name": "string",
        "horizon_hours": "bigint",
        "probability": "double",
        "outcome": "bigint",
        "scored_at": TIMESTAMP_TYPE,
    },
    "model_features": {
        "feature": "string",
        "fill_value": "double",
        "center": "double",
        "spread": "double",
        "coefficient": "double",
    },
    "model_trees": {
        "tree_id": "bigint",
        "model_name": "string",
        "nodes": TREE_NODES_TYPE,
    },
}

# Required columns for tables where the jobs use only a subset of the schema.
REQUIRED_COLUMNS = {
    "admissions": ("hadm_id", "admission_type", "deathtime"),
    "chartevents": ("stay_id", "itemid", "charttime", "valuenum"),
    "labevents": ("labevent_id", "hadm_id", "itemid", "charttime", "valuenum"),
    "inputevents": ("stay_id", "itemid", "starttime"),
    "procedureevents": ("stay_id", "itemid", "starttime"),
    "d_items": ("itemid", "label"),
}


def get_required_schema(table: str, *extra_columns: str) -> Schema:
    """Return the schema of the required columns of ``table``, plus ``extra_columns``."""
    full_schema = SCHEMAS[table]
    return {
        column: full_schema[column]
        for column in (*REQUIRED_COLUMNS.get(table, full_schema), *extra_columns)
    }


def to_ddl(schema: Schema) -> str:
    """Format ``schema`` as a DDL string for Spark readers."""
    return ", ".join(f"{quoted(column)} {dtype}" for column, dtype in schema.items())


def require_columns(
    columns: list[str], required: Schema | tuple[str, ...], table_name: str
) -> None:
    """Raise ``SchemaMismatchError`` listing any ``required`` columns that are missing from ``columns``."""
    missing = [column for column in required if column not in columns]
    if missing:
        raise SchemaMismatchError(
            f"{table_name} lacks required column(s): {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select and cast the columns of ``schema``. Timezone-aware timestamps are converted to ``timestamp_ntz`` in UTC."""
    actual_types = dict(df.dtypes)
    require_columns(list(actual_types), schema, table_name)

    def build_cast_expr(column: str, dtype: str) -> str:
        if actual_types[column] == dtype:
            return quoted(column)
        if (actual_types[column], dtype) == ("timestamp", TIMESTAMP_TYPE):
            return f"{to_utc_ntz(quoted(column))} AS {quoted(column)}"
        return f"CAST({quoted(column)} AS {dtype}) AS {quoted(column)}"

    return df.selectExpr(
        *(build_cast_expr(column, dtype) for column, dtype in schema.items())
    )
