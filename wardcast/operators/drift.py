"""Model input drift relative to a baseline period. No outcome labels are needed, so drift is visible immediately."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wardcast.functions.numeric import round_double
from wardcast.functions.sql import array_literal, literal, summarize
from wardcast.operators.ordering import with_running_totals, build_value_order
from wardcast.sources.scratch import materialize

DECIMALS = 9
QUANTILES = 10
NULL_BIN = -1

# Lower bound on a bin's proportion, to avoid log(0) for empty bins.
MIN_SHARE = 1e-4


def _cells(stays: DataFrame) -> DataFrame:
    exploded_df = stays.selectExpr(
        "stay_month", "posexplode(raw_values) AS (position, raw_value)"
    )
    return exploded_df.selectExpr(
        "stay_month", "position", f"{round_double('raw_value', DECIMALS)} AS value"
    )


def compute_quantile_edges(
    feature_values: DataFrame, n_features: int, n_quantiles: int
) -> list[list[float]]:
    """Return the distinct exact interior quantiles for each ``position``, at most ``n_quantiles - 1`` each."""
    counts = materialize(
        summarize(
            feature_values.where("value IS NOT NULL"),
            ["position", "value"],
            "count(*) AS n",
        )
    )
    cumulative_counts = with_running_totals(
        counts, ["position"], build_value_order(counts, "value"), {"n": "n"}
    )
    quantile_conditions = (
        f"(n_total - 1) * {k} div {n_quantiles} BETWEEN n_so_far - n AND n_so_far - 1"
        for k in range(1, n_quantiles)
    )
    edges = [[] for _ in range(n_features)]
    for position, value in sorted(
        cumulative_counts.where(" OR ".join(quantile_conditions))
        .select("position", "value")
        .collect()
    ):
        edges[position].append(value)
    return edges


def compute_input_drift(
    stays: DataFrame,
    features: Sequence[str],
    baseline_end: datetime,
    n_quantiles: int = QUANTILES,
) -> DataFrame:
    """Compute the missing rate and population stability index (PSI) per feature and month from ``baseline_end`` on.

    ``stays`` must contain ``intime`` and the ``raw_values`` of ``features``. Bins are derived from the stays before
    ``baseline_end``: one for nulls, one per quantile edge and one per interval around the edges. A dominant value,
    such as a flag's 0, therefore gets its own bin. The result is empty if there are no baseline stays.
    """
    month_expr = f"IF(intime < TIMESTAMP_NTZ '{baseline_end}', NULL, trunc(date(intime), 'month')) AS stay_month"
    with_month = materialize(stays.selectExpr(month_expr, "raw_values"))
    edges_by_feature = compute_quantile_edges(
        _cells(with_month.where("stay_month IS NULL")), len(features), n_quantiles
    )
    edges_expr = f"array({', '.join(array_literal(edges, 'double') for edges in edges_by_feature)})[position] AS edges"
    bin_increments = (
        f"IF(value > get(edges, {i}), 2, IF(value = get(edges, {i}), 1, 0))"
        for i in range(n_quantiles - 1)
    )
    bin_expr = f"IF(value IS NULL, {NULL_BIN}, {' + '.join(bin_increments)}) AS bin"
    group_keys = ["position", "stay_month"]
    bin_counts = summarize(
        _cells(with_month)
        .selectExpr("*", edges_expr)
        .selectExpr(*group_keys, bin_expr),
        [*group_keys, "bin"],
        "count(*) AS n",
    )
    histogram_aggs = (
        "sum(n) AS n_stays",
        "map_from_entries(collect_list(struct(bin, n))) AS bins",
    )
    histograms = materialize(summarize(bin_counts, group_keys, *histogram_aggs))

    baseline = histograms.where("stay_month IS NULL").selectExpr(
        "position", "n_stays AS n_baseline", "bins AS usual_bins"
    )
    actual, expected = (
        f"greatest({proportion}, {literal(MIN_SHARE)})"
        for proportion in ("_now / n_stays", "_usual / n_baseline")
    )
    psi_terms = f"map_zip_with(bins, usual_bins, (_bin, _now, _usual) -> ({actual} - {expected}) * ln({actual} / {expected}))"
    return (
        histograms.where("stay_month IS NOT NULL")
        .join(baseline, "position")
        .selectExpr(
            f"{array_literal(features, 'string')}[position] AS feature",
            "stay_month",
            "n_baseline",
            "n_stays",
            f"coalesce(usual_bins[{NULL_BIN}], 0) / n_baseline AS baseline_missing_rate",
            f"coalesce(bins[{NULL_BIN}], 0) / n_stays AS missing_rate",
            f"aggregate(sort_array(map_values({psi_terms})), 0D, (_sum, _term) -> _sum + _term) AS stability_index",
        )
    )
