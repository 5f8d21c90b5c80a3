"""Convert a packed feature matrix to model inputs: missingness flags, imputation and scaling.

Model inputs are stored as two arrays per stay, ``raw_values`` and ``input_values``, in the feature
order of an ``InputSpec``.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wardcast.clinical import CATEGORICAL_COLUMNS
from wardcast.functions.numeric import clamp
from wardcast.functions.sql import array_literal, summarize
from wardcast.operators.features import (
    PREDICTORS,
    CategoryLevels,
    explode_features,
    unpivot_predictors,
    get_predictor_names,
)
from wardcast.operators.ordering import exact_medians, leave_one_out_medians
from wardcast.sources.tables import create_small_df

FLAG, COUNT = "_missing", "_count"
MEDIAN_SKETCH_ACCURACY = 1_000


@dataclass(frozen=True)
class InputSpec:
    """A model's input features, sorted by code point, and the fill value used to impute each."""

    features: tuple[str, ...]
    fill_values: tuple[float, ...]

    def __post_init__(self):
        if list(self.features) != sorted(set(self.features)) or len(
            self.features
        ) != len(self.fill_values):
            raise ValueError(
                "features must be distinct and sorted, with one fill value each"
            )

    @classmethod
    def of(cls, fill_values: dict[str, float]) -> "InputSpec":
        """Create a spec from a mapping of feature to fill value, in any order."""
        features = tuple(sorted(fill_values))
        return cls(features, tuple(float(fill_values[feature]) for feature in features))

    def levels(self) -> CategoryLevels:
        """Return the category levels parsed from the one-hot feature names."""
        non_flag_features = [
            feature for feature in self.features if not feature.endswith(FLAG)
        ]
        return {
            column: [
                feature.removeprefix(f"{column}_")
                for feature in non_flag_features
                if feature.startswith(f"{column}_")
            ]
            for column in CATEGORICAL_COLUMNS
        }


class Scaling(NamedTuple):
    """Per-feature standardization parameters, applied as ``(value - center) / spread``."""

    center: np.ndarray
    spread: np.ndarray

    def applied_to(self, values_expr: str) -> str:
        """Return a SQL expression that scales the array ``values_expr``."""
        center = array_literal(self.center, "double")
        spread = array_literal(self.spread, "double")
        return f"transform({values_expr}, (_value, _at) -> (_value - {center}[_at]) / {spread}[_at])"


def filled(inputs: np.ndarray, fill_values: np.ndarray) -> np.ndarray:
    """Return the input matrix with NaNs replaced by ``fill_values``."""
    return np.where(np.isnan(inputs), fill_values, inputs)


def _unpivot_non_count_predictors(
    matrix_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    return unpivot_predictors(matrix_df, keep_cols).where(
        f"NOT endswith(feature, '{COUNT}')"
    )


def _build_input_spec(
    matrix_df: DataFrame, medians: Mapping[str, float | None]
) -> InputSpec:
    predictors = get_predictor_names(matrix_df)
    missing_flags = {
        feature + FLAG: 0.0 for feature in predictors if not feature.endswith(COUNT)
    }
    return InputSpec.of(
        {
            **missing_flags,
            **{feature: medians.get(feature) or 0.0 for feature in predictors},
        }
    )


def fit_imputation(train_df: DataFrame) -> InputSpec:
    """Fit fill values on the training rows only.

    A missing count means that nothing was measured, so it becomes 0. Any other predictor is imputed
    with its exact median, or 0 if it is always null, and gets a NAME_missing flag.
    """
    return _build_input_spec(
        train_df,
        dict(
            exact_medians(
                _unpivot_non_count_predictors(train_df), ["feature"], "feature_value"
            ).collect()
        ),
    )


def fit_out_of_fold_imputations(
    train_df: DataFrame, fold_col: str, n_folds: int
) -> list[InputSpec]:
    """For each zero-based fold in ``fold_col``, return the result of ``fit_imputation`` on all other folds."""
    median_rows = leave_one_out_medians(
        _unpivot_non_count_predictors(train_df, [fold_col]),
        ["feature"],
        fold_col,
        "feature_value",
    ).collect()
    medians_by_fold = defaultdict(dict)
    for feature, held_out_fold, median in median_rows:
        medians_by_fold[held_out_fold][feature] = median
    return [
        _build_input_spec(
            train_df, medians_by_fold[None] | medians_by_fold[held_out_fold]
        )
        for held_out_fold in range(n_folds)
    ]


def approx_medians(
    matrix_df: DataFrame, group_col: str, groups: Sequence[int]
) -> DataFrame:
    """Compute a ``median_estimate`` per group and predictor from quantile sketches (0.1% rank error, no sort).

    Each of the ``groups`` in ``group_col`` is reported even if it has no rows; its estimates are then 0.
    """
    groups_df = create_small_df(
        matrix_df.sparkSession,
        {group_col: "bigint"},
        [{group_col: group} for group in groups],
    )
    predictors = get_predictor_names(matrix_df)
    value_exprs = {
        name: f"{PREDICTORS}[{i}]"
        for i, name in enumerate(predictors)
        if not name.endswith(COUNT)
    }
    count_exprs = ", ".join(f"count({expr})" for expr in value_exprs.values())
    median_exprs = ", ".join(
        f"percentile_approx({expr}, 0.5D, {MEDIAN_SKETCH_ACCURACY})"
        for expr in value_exprs.values()
    )
    padded_df = matrix_df.unionByName(groups_df, allowMissingColumns=True)
    aggregated_df = summarize(
        padded_df,
        [group_col],
        f"array({count_exprs}) AS counts",
        f"array({median_exprs}) AS medians",
    )
    return explode_features(
        aggregated_df,
        [group_col],
        list(value_exprs),
        n_present="counts",
        median_estimate="medians",
    ).fillna(0)


def build_model_inputs(
    matrix_df: DataFrame, spec: InputSpec, keep_cols: Sequence[str] = ("stay_id",)
) -> DataFrame:
    """Return ``keep_cols`` with ``raw_values`` (null where missing) and ``input_values`` (imputed).

    Each feature resolves to the predictor of the same name or to a missingness flag. Any other is treated as missing.
    """
    predictors = get_predictor_names(matrix_df)
    null_index = len(predictors)
    zero_index = len(predictors) + 1
    positions = {feature: i for i, feature in enumerate(predictors)}

    def resolve_source_index(feature: str) -> int:
        """Return the index of the value to read or, for a flag, the bitwise complement of the index to null-check."""
        if feature in positions or not feature.endswith(FLAG):
            return positions.get(feature, null_index)
        base_index = resolve_source_index(feature.removesuffix(FLAG))
        return ~base_index if base_index >= 0 else zero_index

    source_indices = array_literal(map(resolve_source_index, spec.features), "int")
    lookup_expr = f"""CASE
        WHEN _at < 0 THEN double(get({PREDICTORS}, ~_at) IS NULL)
        WHEN _at = {zero_index} THEN 0D
        ELSE get({PREDICTORS}, _at) END"""
    raw_df = matrix_df.selectExpr(
        *keep_cols, f"transform({source_indices}, _at -> {lookup_expr}) AS raw_values"
    )
    imputed_expr = f"zip_with(raw_values, {array_literal(spec.fill_values, 'double')}, (_raw, _fill) -> coalesce(_raw, _fill))"
    return raw_df.selectExpr("*", f"{imputed_expr} AS input_values")


def fit_scalings(
    inputs_df: DataFrame, n_features: int, subset_filters: Sequence[str]
) -> list[Scaling]:
    """Compute the mean and population standard deviation of each input, for each row subset, in one pass.

    Each subset is given as a SQL predicate. A constant input gets spread 1; an empty subset gets the identity scaling.
    """

    def build_moments_expr(predicate: str) -> str:
        aggregates = ("min", "max", "avg", "stddev_pop")
        low, high, mean, stddev = (
            f"{aggregate}(value) FILTER (WHERE {predicate})" for aggregate in aggregates
        )
        return f"array(coalesce({clamp(mean, low, high)}, 0D), IF({low} < {high}, {stddev}, 1D))"

    values_df = inputs_df.selectExpr(
        "*", "posexplode_outer(input_values) AS (position, value)"
    )
    moments = np.tile([0.0, 1.0], (n_features, len(subset_filters), 1))
    for position, *subset_moments in summarize(
        values_df, ["position"], *map(build_moments_expr, subset_filters)
    ).collect():
        moments[position] = subset_moments
    return [
        Scaling(moments[:, i, 0].copy(), moments[:, i, 1].copy())
        for i in range(len(subset_filters))
    ]


def fit_scaling(inputs_df: DataFrame, n_features: int) -> Scaling:
    """Fit a scaling that standardizes each input to mean 0 and standard deviation 1 over all rows."""
    return fit_scalings(inputs_df, n_features, ["true"])[0]


def fit_out_of_fold_scalings(
    inputs_df: DataFrame, fold_col: str, fill_values: np.ndarray
) -> list[Scaling]:
    """For each fold in ``fold_col``, fit a scaling on all other folds, imputed with that fold's row of ``fill_values``.

    Moments are computed once per fold and then pooled. Imputed values are pooled as an extra group with zero variance.
    """
    values_df = inputs_df.selectExpr(
        fold_col, "posexplode(input_values) AS (position, value)"
    )
    stat_exprs = (
        "count(*)",
        *(f"{name}(value)" for name in ("count", "avg", "var_pop", "min", "max")),
    )
    fold_stats = np.zeros((len(stat_exprs), *fill_values.shape))
    fold_ids, positions, *stat_arrays = (
        summarize(values_df, [fold_col, "position"], *stat_exprs).toArrow().columns
    )
    fold_stats[:, fold_ids, positions] = stat_arrays

    def pool_other_folds(held_out_fold: int, fill_row: np.ndarray) -> Scaling:
        n_rows, *observed_stats = np.delete(fold_stats, held_out_fold, axis=1)
        imputed_stats = (
            (n_rows - observed_stats[0]).sum(axis=0),
            fill_row,
            np.zeros_like(fill_row),
            fill_row,
            fill_row,
        )
        count, mean, variance, low, high = map(
            np.vstack, zip(observed_stats, imputed_stats)
        )
        weights = count / np.maximum(count.sum(axis=0), 1)
        non_empty = count > 0
        low = low.min(axis=0, where=non_empty, initial=np.inf)
        high = high.max(axis=0, where=non_empty, initial=-np.inf)
        center = np.where(
            low == high, low, (weights * mean).sum(axis=0, where=non_empty)
        )
        stddev = np.sqrt(
            (weights * (variance + (mean - center) ** 2)).sum(axis=0, where=non_empty)
        )
        return Scaling(center, np.where(low < high, stddev, 1.0))

    return [
        pool_other_folds(held_out_fold, fill_row)
        for held_out_fold, fill_row in enumerate(fill_values)
    ]
