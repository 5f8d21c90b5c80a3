"""Build the tables for feature attribution plots, at cohort level and per stay.

Each stay's attributions are stored in one array, so ranking them needs no shuffle. Magnitudes are rounded
to nine decimals so that floating-point noise cannot reorder equal values; ties are broken by feature name.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from wardcast.clinical import DEPENDENCE_PREFERENCES
from wardcast.functions.numeric import round_double
from wardcast.functions.sql import (
    array_literal,
    map_lookup,
    literal,
    literal_list,
    summarize,
)
from wardcast.functions.text import MONITORING_TYPES, feature_type
from wardcast.operators.display import with_display_text
from wardcast.operators.features import explode_features
from wardcast.sources.scratch import materialize

DECIMALS = 9
TOP_FEATURES = 15
TOP_MONITORING_FEATURES = 10
SUMMARY_FEATURES = 20
REASONS_PER_STAY = 12
FACTORS_PER_EFFECT = 5
WATERFALL_BARS = 10


@dataclass(frozen=True)
class Attributions:
    """A model's output for each stay, decomposed into ``base_value`` and one attribution per feature.

    ``rows`` has the ``key`` and three arrays in the order of the sorted ``features``: ``raw_values``,
    ``input_values`` and ``attributions``. For a linear model it also has ``scaled_values``.
    """

    rows: DataFrame
    features: tuple[str, ...]
    base_value: float
    key: str = "stay_id"

    def long(self, *value_cols: str, also: Sequence[str] = ()) -> DataFrame:
        """Return one row per stay and feature, with ``attribution``, ``base_value`` and ``value_cols``.

        The supported value columns are 'input_value' (the default) and 'scaled_value'.
        """
        array_cols = {
            name: f"{name}s"
            for name in (*(value_cols or ["input_value"]), "attribution")
        }
        exploded_df = explode_features(
            self.rows, [self.key, *also], self.features, **array_cols
        )
        return exploded_df.selectExpr("*", f"{literal(self.base_value)} AS base_value")

    def materialized(self) -> "Attributions":
        """Return a copy with ``rows`` materialized, to avoid recomputing attributions that are read twice."""
        return replace(self, rows=materialize(self.rows))


def compute_global_importance(
    attributions: Attributions, top_k: int = TOP_FEATURES
) -> DataFrame:
    """Return one row per feature with its mean absolute attribution, importance rank and type."""
    means_df = summarize(
        attributions.long(), ["feature"], "avg(abs(attribution)) AS mean_abs_shap"
    )
    rank_expr = f"row_number() OVER (ORDER BY {round_double('mean_abs_shap', DECIMALS)} DESC, feature)"
    return means_df.selectExpr(
        "*", f"CAST({rank_expr} AS BIGINT) AS importance_rank"
    ).selectExpr(
        "*",
        f"importance_rank <= {top_k} AS is_top",
        f"{feature_type('feature')} AS feature_type",
    )


def select_top_monitoring_features(
    importance_df: DataFrame, k: int = TOP_MONITORING_FEATURES
) -> DataFrame:
    """Return the top ``k`` count and flag features, with their rank among all features.

    These reflect staff behaviour rather than patient condition, and may not generalise to another hospital.
    """
    monitoring_df = importance_df.where(
        f"feature_type IN ({literal_list(MONITORING_TYPES.values())})"
    )
    top_df = monitoring_df.orderBy("importance_rank").limit(k)
    return top_df.selectExpr(
        "feature", "feature_type", "mean_abs_shap", "importance_rank"
    )


def _select_feature_attributions(
    attributions: Attributions, selected_df: DataFrame, *value_cols: str
) -> DataFrame:
    """Join per-stay attributions to ``selected_df``, a subset of the importance table with one row per feature."""
    return attributions.long(*value_cols).join(materialize(selected_df), "feature")


def build_attribution_summary(
    attributions: Attributions,
    value_col: str = "input_value",
    k: int = SUMMARY_FEATURES,
) -> DataFrame:
    """Return each stay's value and attribution for the ``k`` most important features."""
    top_df = compute_global_importance(attributions, k).where("is_top")
    points_df = _select_feature_attributions(attributions, top_df, value_col)
    return points_df.selectExpr(
        "feature", attributions.key, "importance_rank", value_col, "attribution"
    )


def build_dependence_table(
    attributions: Attributions,
    preferences: Sequence[Sequence[str]] = DEPENDENCE_PREFERENCES,
) -> DataFrame:
    """Return each stay's value and attribution for the first available, unused feature of each preference list.

    ``input_value`` is in the feature's original unit. Linear models also get its z-score, ``scaled_value``.
    """
    list_numbers: dict[str, int] = {}
    for list_number, candidates in enumerate(preferences, start=1):
        if available := [
            name
            for name in candidates
            if name in attributions.features and name not in list_numbers
        ]:
            list_numbers[available[0]] = list_number
    list_number_expr = (
        f"{map_lookup('feature', list_numbers, 'bigint(NULL)')} AS list_number"
    )
    selected_df = (
        compute_global_importance(attributions)
        .selectExpr("*", list_number_expr)
        .where("list_number IS NOT NULL")
    )
    importance_cols = ("feature_type", "importance_rank", "mean_abs_shap")
    value_cols = [
        name
        for name in ("input_value", "scaled_value")
        if f"{name}s" in attributions.rows.columns
    ]
    points_df = _select_feature_attributions(attributions, selected_df, *value_cols)
    return points_df.selectExpr(
        "feature",
        attributions.key,
        "list_number",
        *value_cols,
        "attribution",
        *importance_cols,
    )


def _with_attribution_order(attributions: Attributions) -> DataFrame:
    """Add ``_order``, the feature indices sorted by descending absolute attribution."""
    sort_keys = f"transform(attributions, (_share, _at) -> struct(-rint(abs(_share) * 1e{DECIMALS}) AS size, _at AS at))"
    return attributions.rows.selectExpr("*", f"sort_array({sort_keys}).at AS _order")


def compute_local_contributions(
    attributions: Attributions, glossary_df: DataFrame, k: int = REASONS_PER_STAY
) -> DataFrame:
    """Return each stay's top ``k`` contributions by magnitude, with the formatted raw value and risk direction."""
    top_df = _with_attribution_order(attributions).selectExpr(
        "*", f"posexplode(slice(_order, 1, {k})) AS (_place, _at)"
    )
    contributions_df = top_df.selectExpr(
        attributions.key,
        "_place + 1L AS contribution_rank",
        f"{array_literal(attributions.features, 'string')}[_at] AS feature",
        "raw_values[_at] AS raw_value",
        "attributions[_at] AS attribution",
    )
    direction_expr = f"IF({round_double('attribution', DECIMALS)} > 0, 'Increases risk', 'Decreases risk') AS direction"
    return with_display_text(contributions_df, glossary_df).selectExpr(
        attributions.key,
        "contribution_rank",
        "feature",
        "label",
        "value_text",
        "attribution",
        direction_expr,
    )


def select_risk_drivers(
    contributions_df: DataFrame, k: int = FACTORS_PER_EFFECT, key: str = "stay_id"
) -> DataFrame:
    """Select up to ``k`` risk-raising and ``k`` risk-lowering factors per stay from ``compute_local_contributions``."""
    rounded_expr = round_double("attribution", DECIMALS)
    effects_df = contributions_df.where(f"{rounded_expr} != 0").selectExpr(
        "*", f"IF({rounded_expr} > 0, 'raises', 'lowers') AS effect"
    )
    rank_expr = f"row_number() OVER (PARTITION BY {key}, effect ORDER BY contribution_rank) AS _place"
    output_cols = ("feature", "contribution_rank", "label", "value_text", "attribution")
    top_df = effects_df.selectExpr("*", rank_expr).where(f"_place <= {k}")
    return top_df.selectExpr(
        key, "effect", "CAST(_place AS BIGINT) AS driver_rank", *output_cols
    )


def build_waterfall_table(
    attributions: Attributions, max_bars: int = WATERFALL_BARS, also: Sequence[str] = ()
) -> DataFrame:
    """Build each stay's waterfall from the base value (position 0) to the model output in at most ``max_bars`` bars.

    If there are more features than bars, the last bar, '(other)', sums the remaining features.
    """
    keep_cols = [attributions.key, *also]
    n_features = len(attributions.features)
    n_shown = n_features if n_features <= max_bars else max_bars - 1
    names_expr = array_literal(attributions.features, "string")
    bar_exprs = [
        f"array(struct('(base)' AS feature, 0L AS n_features, {literal(attributions.base_value)} AS contribution))",
        f"""transform(slice(_order, 1, {n_shown}),
            _at -> struct({names_expr}[_at] AS feature, 1L AS n_features, attributions[_at] AS contribution))""",
    ]
    if n_shown < n_features:
        remainder_expr = f"aggregate(slice(_order, {n_shown + 1}, {n_features}), 0D, (_sum, _at) -> _sum + attributions[_at])"
        bar_exprs.append(
            f"array(struct('(other)' AS feature, {n_features - n_shown}L AS n_features, {remainder_expr} AS contribution))"
        )
    bars_df = _with_attribution_order(attributions).selectExpr(
        *keep_cols, f"concat({', '.join(bar_exprs)}) AS _bars"
    )
    bar_sizes_df = bars_df.selectExpr("*", "_bars.contribution AS _sizes")
    return bar_sizes_df.selectExpr(
        "*", "posexplode_outer(_bars) AS (_place, _bar)"
    ).selectExpr(
        *keep_cols,
        "CAST(_place AS BIGINT) AS position",
        "_bar.*",
        "aggregate(slice(_sizes, 1, _place + 1), 0D, (_sum, _size) -> _sum + _size) AS running_total",
    )
