"""Build the feature matrix, with one unlabelled row per cohort stay.

The matrix is stored in wide format, with one column per predictor, but processed in packed format: a
single ``predictors`` array with the names in its column metadata. Query plans over hundreds of
columns are slow to optimise, and generate methods too long for the JVM to compile.
"""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, NumericType

from wardcast.clinical import (
    CATEGORICAL_COLUMNS,
    ID_COLUMNS,
    LABEL_COLUMNS,
    PLACEHOLDER_FEATURE,
    STATISTICS,
)
from wardcast.functions.numeric import binary_encode, safe_divide
from wardcast.functions.sql import (
    array_literal,
    rename_by_position,
    literal,
    quoted,
    summarize,
)
from wardcast.operators.readings import Signal, get_signal_names
from wardcast.sources.tables import collect_bounded

CategoryLevels = Mapping[str, Sequence[str]]

PREDICTORS = "predictors"
MAX_LEVELS = 2_000
DUPLICATE_SUFFIX_RE = re.compile(r"~\d+\Z")


def column_names(features: Iterable[str]) -> list[str]:
    """Return column names that are unique under Spark's case-insensitive name resolution.

    A feature whose name differs only in case from an earlier one gets the suffix ``~2``, ``~3`` and
    so on. ``feature_of`` is the inverse.
    """
    name_counts, names = Counter(), []
    for feature in features:
        normalized = feature.upper().casefold()
        name_counts[normalized] += 1
        names.append(
            f"{feature}~{name_counts[normalized]}"
            if name_counts[normalized] > 1 or DUPLICATE_SUFFIX_RE.search(feature)
            else feature
        )
    return names


def feature_of(column: str) -> str:
    """Return the feature name for a column, stripping any suffix added by ``column_names``."""
    return DUPLICATE_SUFFIX_RE.sub("", column)


def _build_packed_matrix(
    df: DataFrame, keep_cols: Iterable[str], values: str, types: Mapping[str, str]
) -> DataFrame:
    """Select ``keep_cols`` and the array expression ``values``, with predictor names and storage types as metadata."""
    metadata = {"features": list(types), "types": list(types.values())}
    return df.select(
        *keep_cols,
        expr(f"CAST({values} AS ARRAY<DOUBLE>)").alias(PREDICTORS, metadata=metadata),
    )


def get_predictor_names(matrix_df: DataFrame) -> list[str]:
    """Return the predictor names of a packed matrix, in array order."""
    return matrix_df.schema[PREDICTORS].metadata["features"]


def pack_predictors(wide_df: DataFrame) -> DataFrame:
    """Pack all numeric and boolean columns except ids and labels into one array. NaN becomes null."""
    column_types = {
        field.name: field.dataType.simpleString()
        for field in wide_df.schema
        if field.name not in ID_COLUMNS + LABEL_COLUMNS
        and isinstance(field.dataType, NumericType | BooleanType)
    }
    renamed_df, columns = rename_by_position(wide_df, column_types)
    values_expr = (
        f"array({', '.join(f'nanvl(double({column}), NULL)' for column in columns)})"
    )
    keep_cols = (
        quoted(column) for column in wide_df.columns if column not in column_types
    )
    return _build_packed_matrix(
        renamed_df,
        keep_cols,
        values_expr,
        {feature_of(column): dtype for column, dtype in column_types.items()},
    )


def join_packed(packed_df: DataFrame, narrow_df: DataFrame) -> DataFrame:
    """Join packed feature rows to a narrow table on ``stay_id``, without broadcasting the arrays.

    Spark's size estimate assumes one element per array, so it would treat even a very wide matrix as the smaller side
    and collect it to the driver. Tables bucketed by stay are sort-merge joined without a shuffle.
    """
    return packed_df.join(narrow_df.hint("merge"), "stay_id")


def feature_columns(
    df: DataFrame, keep_cols: Sequence[str], values: Mapping[str, str]
) -> DataFrame:
    """Select ``keep_cols`` and one column per feature, computed from its expression in ``values``."""
    return df.selectExpr(*map(quoted, keep_cols), *values.values()).toDF(
        *keep_cols, *column_names(values)
    )


def unpack_predictors(matrix_df: DataFrame) -> DataFrame:
    """Convert a packed matrix to wide format."""
    metadata = matrix_df.schema[PREDICTORS].metadata
    value_exprs = (
        f"CAST({PREDICTORS}[{i}] AS {dtype})"
        for i, dtype in enumerate(metadata["types"])
    )
    keep_cols = [column for column in matrix_df.columns if column != PREDICTORS]
    return feature_columns(
        matrix_df, keep_cols, dict(zip(metadata["features"], value_exprs))
    )


def collect_category_levels(
    demographics: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> CategoryLevels:
    """Collect the sorted distinct non-null values of each column in one pass. Each becomes a predictor."""
    levels_df = (
        demographics.unpivot([], list(columns), "column", "level")
        .where("level IS NOT NULL")
        .distinct()
    )
    level_rows = collect_bounded(levels_df, MAX_LEVELS, "category levels")
    return {
        column: sorted(row.level for row in level_rows if row.column == column)
        for column in columns
    }


def _build_indicator_exprs(levels: CategoryLevels) -> dict[str, str]:
    return {
        f"{column}_{level}": binary_encode(column, level)
        for column in levels
        for level in levels[column]
    }


def one_hot_encode(
    df: DataFrame, levels: CategoryLevels, keep_cols: Sequence[str] = ("stay_id",)
) -> DataFrame:
    """Return a packed matrix with a 0/1 predictor COLUMN_LEVEL per level. Nulls and unknown levels encode as all zeros."""
    indicator_exprs = _build_indicator_exprs(levels)
    return _build_packed_matrix(
        df,
        keep_cols,
        f"array({', '.join(indicator_exprs.values())})",
        dict.fromkeys(indicator_exprs, "bigint"),
    )


def align_category_levels(matrix_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Align a packed matrix to ``reference_df``, which differs only in its category levels. New indicators are 0."""
    positions = {name: i for i, name in enumerate(get_predictor_names(matrix_df))}
    metadata = reference_df.schema[PREDICTORS].metadata
    value_exprs = (
        f"{PREDICTORS}[{positions[name]}]" if name in positions else "0D"
        for name in metadata["features"]
    )
    keep_cols = (column for column in matrix_df.columns if column != PREDICTORS)
    return _build_packed_matrix(
        matrix_df,
        keep_cols,
        f"array({', '.join(value_exprs)})",
        dict(zip(metadata["features"], metadata["types"])),
    )


def pivot_signals(
    stats: DataFrame, signals: Sequence[Signal], key: Sequence[str] = ("stay_id",)
) -> DataFrame:
    """Pivot ``signal_stats`` into a packed matrix, with a predictor SIGNAL_STAT per listed signal and statistic."""
    stat_exprs = ", ".join(f"double(value_{statistic})" for statistic in STATISTICS)
    signal_map_expr = f"map_from_entries(collect_list(struct(feature_name, array({stat_exprs})))) AS by_signal"
    null_stats = array_literal([None] * len(STATISTICS), "double")
    signal_arrays = ", ".join(
        f"coalesce(by_signal[{literal(name)}], {null_stats})"
        for name in get_signal_names(signals)
    )
    types = {
        f"{name}_{statistic}": "double"
        for name in get_signal_names(signals)
        for statistic in STATISTICS
    }
    return _build_packed_matrix(
        summarize(stats, key, signal_map_expr),
        key,
        f"concat({signal_arrays or 'array()'})",
        types,
    )


def join_within_stays(
    rows: DataFrame, block: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join on a composite ``key``: the stay first, then any columns that distinguish the stay's few rows.

    Only the stay is an equi-join key, so tables already partitioned by stay are not shuffled again. As in
    ``join_packed``, neither side is broadcast.
    """
    stay_col, *secondary_cols = key
    key_aliases = {column: f"_{column}" for column in key}
    conditions = [
        f"{stay_col} = _{stay_col}",
        *(f"{column} BETWEEN _{column} AND _{column}" for column in secondary_cols),
    ]
    joined_df = rows.join(
        block.withColumnsRenamed(key_aliases).hint("merge"),
        expr(" AND ".join(conditions)),
        "left",
    )
    return joined_df.drop(*key_aliases.values())


def join_feature_blocks(
    cohort_df: DataFrame, *blocks: DataFrame, key: Sequence[str] = ("stay_id",)
) -> DataFrame:
    """Left join tables with at most one row per stay to the cohort; unmatched stays get nulls."""
    joined_df = cohort_df.select(*key)
    for block in blocks:
        joined_df = join_within_stays(joined_df, block, key)
    return joined_df


def build_feature_matrix(
    cohort_df: DataFrame | None,
    stats: DataFrame,
    demographics: DataFrame,
    signals: Sequence[Signal],
    levels: CategoryLevels,
    key: Sequence[str] = ("stay_id",),
) -> DataFrame:
    """Pack signal statistics, demographics, shock index and the indicators for ``levels`` per cohort stay.

    No values are imputed and no stays are filtered out: both depend on the horizon and the split, which
    are applied downstream. An unmeasured signal is null in all five statistics, including its count. If
    ``cohort_df`` is None, the stays in ``stats`` are used. A composite ``key`` gives several rows per stay.
    """
    pivoted_df = pivot_signals(stats, signals, key)
    aligned_df = (
        pivoted_df
        if cohort_df is None
        else join_feature_blocks(cohort_df, pivoted_df, key=key)
    )
    stays_df = aligned_df.join(demographics, "stay_id", "left")
    stat_names = get_predictor_names(pivoted_df)
    heart_rate_expr, sbp_expr = (
        (
            f"{PREDICTORS}[{stat_names.index(name)}]"
            if name in stat_names
            else "double(NULL)"
        )
        for name in ("heart_rate_last", "sbp_last")
    )
    integer_exprs = {
        "gender": binary_encode("gender", "M"),
        "age": "age",
        PLACEHOLDER_FEATURE: "0",
        **_build_indicator_exprs(levels),
    }
    values_expr = f"""concat(
        coalesce({PREDICTORS}, array_repeat(double(NULL), {len(stat_names)})),
        array({safe_divide(heart_rate_expr, sbp_expr)}, {", ".join(integer_exprs.values())}))"""
    types = dict.fromkeys([*stat_names, "shock_index"], "double") | dict.fromkeys(
        integer_exprs, "bigint"
    )
    return _build_packed_matrix(stays_df, [*key, "subject_id"], values_expr, types)


def explode_features(
    df: DataFrame, keep_cols: Sequence[str], features: Sequence[str], **array_cols: str
) -> DataFrame:
    """Explode arrays that hold one value per feature into one row per input row and ``feature``.

    Each keyword argument maps an output column to its source array column.
    """
    explode_expr = f"posexplode({array_literal(features, 'string')}) AS (_at, feature)"
    return df.selectExpr(
        *keep_cols, *dict.fromkeys(array_cols.values()), explode_expr
    ).selectExpr(
        *keep_cols,
        "feature",
        *(f"{array_col}[_at] AS {name}" for name, array_col in array_cols.items()),
    )


def unpivot_predictors(matrix_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Unpivot a packed matrix to one row per stay and ``feature``, with its ``feature_value``. Nulls are kept."""
    return explode_features(
        matrix_df, keep_cols, get_predictor_names(matrix_df), feature_value=PREDICTORS
    )
