"""Measurement frequency per signal. Staff test sicker patients more often, so frequency alone predicts risk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardcast.functions.numeric import safe_divide
from wardcast.functions.sql import array_literal, summarize
from wardcast.operators.readings import SIGNAL_KEY, Signal, get_signal_names


def compute_monitoring_intensity(
    stays_df: DataFrame, stats_df: DataFrame, signals: Sequence[Signal], label_col: str
) -> DataFrame:
    """Aggregate the number of measured stays, reading counts and mean value per signal and ``label_col`` class.

    The exact median is computed from a histogram of the counts. The distinct counts sum to at most the
    total number of readings, n, so each histogram has fewer than sqrt(2n) rows.
    """
    names_expr = array_literal(get_signal_names(signals), "string")
    stay_signals_df = stays_df.selectExpr(
        "stay_id", label_col, f"explode({names_expr}) AS feature_name"
    )
    counts_df = stay_signals_df.join(stats_df, list(SIGNAL_KEY), "left").selectExpr(
        "*", "coalesce(value_count, 0) AS readings"
    )
    group_cols = ["feature_name", label_col]
    histogram_df = summarize(
        counts_df,
        [*group_cols, "readings"],
        "count(*) AS stays",
        "sum(value_mean) AS mean_sum",
    ).selectExpr(
        "*",
        f"sum(stays) OVER (PARTITION BY feature_name, {label_col} ORDER BY readings) AS so_far",
        f"sum(stays) OVER (PARTITION BY feature_name, {label_col}) AS total",
    )
    n_measured_expr = "sum(IF(readings > 0, stays, 0))"
    median_bin_expr = (
        "IF(2 * so_far >= total AND 2 * (so_far - stays) <= total, readings, NULL)"
    )
    return summarize(
        histogram_df,
        group_cols,
        "sum(stays) AS n_stays",
        f"{n_measured_expr} AS n_measured",
        f"(sum(stays) - {n_measured_expr}) / sum(stays) AS missing_rate",
        "sum(readings * stays) / sum(stays) AS mean_count",
        f"avg({median_bin_expr}) AS median_count",
        f"{safe_divide('sum(mean_sum)', n_measured_expr)} AS mean_value",
    )
