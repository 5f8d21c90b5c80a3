"""Model persistence using the ``model_features`` and ``model_trees`` tables, plus a metadata file for saved models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardcast.clinical import STORED_LINEAR_INTERCEPT
from wardcast.errors import MissingTableError, SchemaMismatchError
from wardcast.models.predictors import LinearPredictor, RiskModel
from wardcast.models.tree_table import TreeTable, TreeWriter
from wardcast.operators.imputation import InputSpec
from wardcast.session import map_concurrently
from wardcast.sources import files
from wardcast.sources.schemas import SCHEMAS, to_ddl
from wardcast.sources.stages import StageStore
from wardcast.sources.tables import SourceTables, collect_bounded, create_small_df

TREE_KINDS = ("boosted", "forest")
METADATA_FILE = "model.json"
FILL_VALUES_TABLE = "fill_values"
FILL_SCHEMA = {"feature": "string", "fill_value": "double"}

# A model's features and tree metadata are collected to the driver, so their row counts are limited.
MAX_FEATURES = 20_000
MAX_TREES = 1_000_000


def read_linear_model(
    tables: SourceTables, intercept: float = STORED_LINEAR_INTERCEPT
) -> RiskModel:
    """Read the linear model from ``model_features``. The tree models share its input spec."""
    rows = sorted(
        collect_bounded(tables.read("model_features"), MAX_FEATURES, "model features")
    )
    if not rows:
        raise MissingTableError(f"no model is stored in {tables.location}")
    features, fill_values, *linear_params = zip(*rows)
    return RiskModel(
        InputSpec(features, fill_values),
        LinearPredictor(*map(np.array, linear_params), intercept),
    )


def read_tree_models(
    tables: SourceTables, input_spec: InputSpec
) -> dict[str, RiskModel]:
    """Read the models in ``model_trees``, keyed by name. Models too large to send to tasks remain table-backed."""
    trees_df = tables.read("model_trees")
    tree_metadata = sorted(
        collect_bounded(
            trees_df.selectExpr("model_name", "tree_id", "size(nodes)"),
            MAX_TREES,
            "trees",
        )
    )
    kinds = sorted({kind for kind, *_ in tree_metadata})
    if unknown_kinds := set(kinds) - set(TREE_KINDS):
        raise SchemaMismatchError(
            f"the stored trees name unknown models: {sorted(unknown_kinds)}"
        )

    def build_model(kind: str) -> RiskModel:
        ids, sizes = np.array(
            [
                id_and_size
                for model_name, *id_and_size in tree_metadata
                if model_name == kind
            ]
        ).T
        table = TreeTable(
            kind,
            trees_df.where(f"model_name = '{kind}'"),
            input_spec.features,
            ids,
            sizes,
        )
        return RiskModel(input_spec, table.loaded_if_small())

    return dict(zip(kinds, map_concurrently(tables.spark, build_model, kinds)))


def save_model(spark: SparkSession, model: RiskModel, path: str) -> None:
    """Save a model with its fill values and scaling, using the same schemas as the source model tables."""
    predictor = model.predictor
    n_features = len(model.inputs.features)
    is_linear = predictor.kind == "linear"
    linear = (
        predictor
        if is_linear
        else LinearPredictor(
            np.zeros(n_features), np.ones(n_features), np.zeros(n_features), 0.0
        )
    )
    columns = (
        model.inputs.features,
        model.inputs.fill_values,
        linear.center,
        linear.spread,
        linear.coefficients,
    )
    features_table = pa.table(dict(zip(SCHEMAS["model_features"], columns)))

    with files.replacing(spark, path) as staging_path:
        features_df = spark.createDataFrame(
            features_table, to_ddl(SCHEMAS["model_features"])
        ).coalesce(1)
        features_df.write.parquet(
            files.join_path(staging_path, "model_features.parquet")
        )
        if not is_linear:
            writer = TreeWriter(
                spark,
                files.join_path(staging_path, "model_trees.parquet"),
                model.inputs.features,
            )
            for block in (
                predictor.blocks() if isinstance(predictor, TreeTable) else [predictor]
            ):
                writer.add(block)
        metadata = {"kind": predictor.kind, "intercept": linear.intercept}
        files.write_record(
            spark, files.join_path(staging_path, METADATA_FILE), metadata
        )


def load_model(spark: SparkSession, path: str) -> RiskModel:
    """Load a model written by ``save_model``."""
    path = files.current(spark, path)
    metadata = files.read_json_record(spark, files.join_path(path, METADATA_FILE))
    if not metadata:
        raise MissingTableError(f"no finished model is stored in {path}")
    tables = SourceTables(spark, path)
    linear_model = read_linear_model(tables, metadata["intercept"])
    return (
        linear_model
        if metadata["kind"] == "linear"
        else read_tree_models(tables, linear_model.inputs)[metadata["kind"]]
    )


def save_fill_values(store: StageStore, input_spec: InputSpec) -> DataFrame:
    """Save fitted fill values separately so that new stays are imputed consistently, and return the table."""
    rows = [
        dict(zip(FILL_SCHEMA, row))
        for row in zip(input_spec.features, input_spec.fill_values)
    ]
    return store.write(
        FILL_VALUES_TABLE, create_small_df(store.spark, FILL_SCHEMA, rows)
    )


def load_fill_values(store: StageStore) -> InputSpec:
    """Load the fill values written by ``save_fill_values``."""
    return InputSpec.of(
        dict(
            collect_bounded(store.read(FILL_VALUES_TABLE), MAX_FEATURES, "fill values")
        )
    )
