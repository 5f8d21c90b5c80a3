"""Score the rows produced by ``build_model_inputs``. Nothing in this module triggers a shuffle."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, zip_with
from pyspark.sql.types import ArrayType, DoubleType

from wardcast.functions.numeric import sigmoid
from wardcast.functions.risk import predict_label
from wardcast.functions.sql import array_literal, literal
from wardcast.models.predictors import (
    LinearPredictor,
    Predictor,
    TreeEnsemble,
    as_matrix,
)
from wardcast.models.tree_table import TreeTable
from wardcast.operators.imputation import Scaling
from wardcast.settings import DECISION_THRESHOLD
from wardcast.sources.scratch import materialize, release_materialized


def batch_udf(compute, *extra_columns: str) -> Column:
    """Build an array column with an Arrow UDF. ``compute`` maps an input matrix and any extra columns to a matrix.

    The UDF is marked non-deterministic only so that Spark does not copy it into filters and evaluate it twice.
    """

    def process_batch(vectors: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        result = compute(
            as_matrix(vectors),
            *(column.to_numpy(zero_copy_only=False) for column in extra_arrays),
        )
        return pa.ListArray.from_arrays(
            np.arange(len(result) + 1, dtype=np.int32) * result.shape[1], result.ravel()
        )

    return arrow_udf(process_batch, ArrayType(DoubleType())).asNondeterministic()(
        "input_values", *extra_columns
    )


def _linear_output_expr(predictor: LinearPredictor) -> str:
    scaled = Scaling(predictor.center, predictor.spread).applied_to("input_values")
    terms = f"zip_with({scaled}, {array_literal(predictor.coefficients, 'double')}, (_scaled, _weight) -> _scaled * _weight)"
    return f"aggregate({terms}, {literal(predictor.intercept)}, (_sum, _term) -> _sum + _term)"


def sum_over_tree_blocks(
    inputs: DataFrame,
    trees: TreeTable,
    output_column: str,
    compute: Callable[[TreeEnsemble, np.ndarray], np.ndarray],
) -> DataFrame:
    """Add the array ``output_column`` with the result of ``compute`` for the full ensemble, accumulated by block.

    Each block of trees takes one pass, which adds its weighted contribution and materializes the rows. No process
    holds more than one block, and losing an executor requires recomputing only part of one pass.
    """

    def compute_weighted(
        block: TreeEnsemble, weight: float, batch: np.ndarray
    ) -> np.ndarray:
        return compute(block, batch) * weight

    result_df = None
    for block in trees.blocks():
        contribution = batch_udf(
            partial(compute_weighted, block, trees.share_of(block))
        )
        if result_df is None:
            result_df = materialize(inputs.withColumn(output_column, contribution))
        else:
            previous_df = result_df
            result_df = materialize(
                result_df.withColumn(
                    output_column,
                    zip_with(output_column, contribution, lambda a, b: a + b),
                )
            )
            release_materialized(previous_df)
    return result_df


def _build_raw_outputs_column(predictors: Sequence[Predictor]) -> Column:
    """Build an array column of each predictor's output. If all predictors are linear, it is evaluated in the JVM."""
    if all(predictor.kind == "linear" for predictor in predictors):
        return expr(
            f"CAST(array({', '.join(map(_linear_output_expr, predictors))}) AS ARRAY<DOUBLE>)"
        )
    return batch_udf(
        lambda inputs: np.array([p.raw_output(inputs) for p in predictors])
        .reshape(-1, len(inputs))
        .T
    )


def with_raw_outputs(inputs: DataFrame, predictors: Sequence[Predictor]) -> DataFrame:
    """Add the array ``_outputs`` with each predictor's raw output. In-memory predictors share a single pass."""
    in_memory, output_exprs, df = [], [], inputs
    for i, predictor in enumerate(predictors):
        if isinstance(predictor, TreeTable):
            df = sum_over_tree_blocks(
                df,
                predictor,
                f"_of_{i}",
                lambda block, batch: block.raw_output(batch)[:, None],
            )
            output_exprs.append(f"_of_{i}[0]")
        else:
            output_exprs.append(f"_held[{len(in_memory)}]")
            in_memory.append(predictor)
    array_expr = f"CAST(array({', '.join(output_exprs)}) AS ARRAY<DOUBLE>) AS _outputs"
    return df.withColumn("_held", _build_raw_outputs_column(in_memory)).selectExpr(
        *inputs.columns, array_expr
    )


def score_predictors(
    inputs: DataFrame,
    predictors: dict[str, Predictor] | dict[int, Predictor],
    key_column: str = "model_name",
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return one row per input row and predictor, with the predictor's key in ``key_column``. Inputs are read once.

    ``raw_output``, ``probability`` and ``prediction`` replace the two input arrays.
    """
    passthrough_columns = [
        column
        for column in inputs.columns
        if column not in ("raw_values", "input_values")
    ]
    keys = array_literal(
        predictors,
        "string" if all(isinstance(key, str) for key in predictors) else "bigint",
    )
    is_probability = array_literal(
        (predictor.kind == "forest" for predictor in predictors.values()), "boolean"
    )
    return (
        with_raw_outputs(inputs, list(predictors.values()))
        .selectExpr("*", f"posexplode({keys}) AS (_at, {key_column})")
        .selectExpr(
            *passthrough_columns,
            key_column,
            "_outputs[_at] AS raw_output",
            f"IF({is_probability}[_at], _outputs[_at], {sigmoid('_outputs[_at]')}) AS probability",
        )
        .selectExpr("*", f"{predict_label('probability', threshold)} AS prediction")
    )


def score(
    inputs: DataFrame, predictor: Predictor, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Score ``inputs`` with a single predictor; see ``score_predictors``."""
    return score_predictors(
        inputs, {predictor.kind: predictor}, "_kind", threshold
    ).drop("_kind")


def with_probability(inputs: DataFrame, predictor: Predictor) -> DataFrame:
    """Add ``probability`` and keep the input arrays for downstream jobs that display or explain them."""
    probability_expr = (
        "_outputs[0]" if predictor.kind == "forest" else sigmoid("_outputs[0]")
    )
    return with_raw_outputs(inputs, [predictor]).selectExpr(
        *inputs.columns, f"{probability_expr} AS probability"
    )
