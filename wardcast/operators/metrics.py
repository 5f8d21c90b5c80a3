"""Model evaluation metrics. Aggregations take grouping columns, so one job evaluates all models at once.

``scored_df`` must have a non-null ``probability`` and a 0/1 ``outcome``; ``filter_labelled_scores`` ensures both.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardcast.functions.numeric import clamp, safe_divide, share
from wardcast.functions.risk import is_valid_probability
from wardcast.functions.sql import array_literal, literal, summarize
from wardcast.operators.joins import skew_aware_join
from wardcast.operators.ordering import with_running_totals, build_value_order
from wardcast.settings import DECISION_THRESHOLD
from wardcast.sources.scratch import materialize

METRIC_NAMES = ("accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc")
SWEEP_PERCENTS = tuple(range(5, 100, 5))
RELIABILITY_BINS = 10
SKETCH_ACCURACY = 10_000
SKETCH_POINTS = 256
Z_SCORE_95 = 1.96

CLASS_COUNT_EXPRS = (
    "count_if(outcome = 1) AS n_positive",
    "count_if(outcome = 0) AS n_negative",
)
CONFUSION_RATE_EXPRS = (
    f"{share('tp + tn', 'tp + fp + fn + tn')} AS accuracy",
    f"{share('tp', 'tp + fp')} AS precision",
    f"{share('tp', 'tp + fn')} AS recall",
    f"{share('2 * tp', '2 * tp + fp + fn')} AS f1",
)


def filter_labelled_scores(scores_df: DataFrame) -> DataFrame:
    """Keep the logged scores that have a valid probability and a 0/1 outcome."""
    return scores_df.where(
        f"{is_valid_probability('probability')} AND outcome IN (0, 1)"
    )


def compute_threshold_metrics(
    scored_df: DataFrame, by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1. A rate with a zero denominator is 0."""
    is_alert = f"probability >= {literal(threshold)}"
    return summarize(
        scored_df,
        by,
        f"count_if({is_alert} AND outcome = 1) AS tp",
        f"count_if({is_alert} AND outcome = 0) AS fp",
        f"count_if(NOT {is_alert} AND outcome = 1) AS fn",
        f"count_if(NOT {is_alert} AND outcome = 0) AS tn",
    ).selectExpr("*", *CONFUSION_RATE_EXPRS)


def sweep_thresholds(
    scored_df: DataFrame, by: Sequence[str], percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Compute alert rate, precision, recall and specificity at each threshold in a single pass."""

    def build_count_exprs(percent: int) -> str:
        is_alert = f"probability >= {literal(percent / 100)}"
        return f"{literal(percent)}, count_if({is_alert}), count_if({is_alert} AND outcome = 1)"

    steps_expr = f"array({', '.join(f'struct({build_count_exprs(percent)})' for percent in percents)}) AS steps"
    counts_df = summarize(scored_df, by, *CLASS_COUNT_EXPRS, steps_expr)
    return counts_df.selectExpr(
        "*", "inline_outer(steps) AS (threshold_percent, n_alerts, tp)"
    ).selectExpr(
        *by,
        "threshold_percent",
        "n_alerts",
        "tp",
        f"{share('n_alerts', 'n_positive + n_negative')} AS alert_rate",
        f"{share('tp', 'n_alerts')} AS precision",
        f"{share('tp', 'n_positive')} AS recall",
        f"{share('n_negative - (n_alerts - tp)', 'n_negative')} AS specificity",
    )


def build_score_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct probability, with cumulative class counts in descending score order.

    All exact ranking metrics are derived from this table. ``scored_df`` is computed only once, and tied
    scores are pre-aggregated before the shuffle.
    """
    counts_df = materialize(
        summarize(scored_df, [*by, "probability"], *CLASS_COUNT_EXPRS)
    )
    measures = {"positives": "n_positive", "negatives": "n_negative", "points": "1"}
    return with_running_totals(
        counts_df, by, build_value_order(counts_df, "-probability"), measures
    )


def compute_curve_metrics(
    curve_df: DataFrame, by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute class counts, ``METRIC_NAMES`` and lift per group from the output of ``build_score_curve``.

    ``roc_auc`` gives tied pairs half credit and is null unless both classes are present. ``pr_auc`` is
    step-wise average precision, with tied scores treated as one threshold, and is null without positives.
    ``lift`` is ``pr_auc`` divided by prevalence.
    """
    is_alert = f"probability >= {literal(threshold)}"
    totals_df = summarize(
        curve_df,
        by,
        "sum(n_positive + n_negative) AS n_rows",
        f"sum(IF({is_alert}, n_positive, 0)) AS tp",
        f"sum(IF({is_alert}, n_negative, 0)) AS fp",
        f"sum(IF({is_alert}, 0, n_positive)) AS fn",
        f"sum(IF({is_alert}, 0, n_negative)) AS tn",
        "sum(probability * (n_positive + n_negative)) AS probability_sum",
        "sum(n_negative * (positives_so_far - n_positive / 2D)) AS ordered_pairs",
        "sum(n_positive * (positives_so_far / (positives_so_far + negatives_so_far))) AS precision_sum",
    )
    pr_auc = safe_divide("precision_sum", "tp + fn")
    return totals_df.selectExpr(
        *by,
        "n_rows",
        "tp + fn AS n_positive",
        "fp + tn AS n_negative",
        "(tp + fn) / n_rows AS positive_rate",
        "probability_sum / n_rows AS mean_probability",
        *CONFUSION_RATE_EXPRS,
        f"{safe_divide('ordered_pairs', 'double(tp + fn) * (fp + tn)')} AS roc_auc",
        f"{pr_auc} AS pr_auc",
        f"{safe_divide(pr_auc, '(tp + fn) / n_rows')} AS lift",
    )


def evaluate(
    scored_df: DataFrame, by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Build the score curve and return its metrics; see ``compute_curve_metrics``."""
    return compute_curve_metrics(build_score_curve(scored_df, by), by, threshold)


def paired_auc_test(
    scored_df: DataFrame,
    by: Sequence[str],
    model_col: str = "model_name",
    key: str = "stay_id",
) -> DataFrame:
    """Compute both ROC-AUCs, their difference and its standard error per group and model pair, on shared stays.

    A stay's *placement value* is the fraction of the opposite class that a model ranks correctly against it.
    The standard error is derived from the variance of the placement differences (DeLong, DeLong and
    Clarke-Pearson, 1988), which avoids a pairwise comparison of stays.
    """
    pair_cols = [*by, "model_a", "model_b"]
    a_df, b_df = (
        scored_df.selectExpr(
            *by,
            key,
            "outcome",
            f"{model_col} AS model_{s}",
            f"probability AS score_{s}",
        )
        for s in "ab"
    )
    paired_df = materialize(
        a_df.join(b_df, [*by, key, "outcome"]).where("model_a < model_b")
    )
    stacked_df = paired_df.selectExpr(
        *pair_cols,
        "outcome",
        "stack(2, 'a', score_a, 'b', score_b) AS (side, probability)",
    )
    neg_placement = safe_divide("positives_so_far - n_positive / 2D", "positives_total")
    pos_placement = safe_divide(
        "negatives_total - negatives_so_far + n_negative / 2D", "negatives_total"
    )
    curve_df = build_score_curve(stacked_df, [*pair_cols, "side"]).selectExpr(
        "*", f"array({neg_placement}, {pos_placement}) AS at"
    )
    placements_df = materialize(
        curve_df.select(*pair_cols, "side", "probability", "at")
    )
    for side in "ab":
        side_df = placements_df.where(f"side = '{side}'").selectExpr(
            *pair_cols, f"probability AS score_{side}", f"at AS at_{side}"
        )
        paired_df = skew_aware_join(paired_df, side_df, [*pair_cols, f"score_{side}"])
    diff_expr = "at_a[outcome] - at_b[outcome]"
    variances = (
        safe_divide(
            f"var_samp({diff_expr}) FILTER (WHERE outcome = {y})",
            f"count_if(outcome = {y})",
        )
        for y in (0, 1)
    )
    auc_exprs = (
        f"avg(at_{side}[1]) FILTER (WHERE outcome = 1) AS auc_{side}" for side in "ab"
    )
    return summarize(
        paired_df,
        pair_cols,
        *CLASS_COUNT_EXPRS,
        *auc_exprs,
        f"sqrt({' + '.join(variances)}) AS error",
    ).selectExpr(
        "* EXCEPT (error)",
        "auc_a - auc_b AS difference",
        "error AS standard_error",
        f"{literal(Z_SCORE_95)} * error AS margin_95",
    )


def mark_best(metrics_df: DataFrame, by: Sequence[str], tie_breaker: str) -> DataFrame:
    """Add ``is_best``, true for the single row with the highest non-null ``roc_auc`` in each group."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY roc_auc DESC NULLS LAST, {tie_breaker})"
    return metrics_df.selectExpr(
        "*", f"roc_auc IS NOT NULL AND {rank_expr} = 1 AS is_best"
    )


def compute_roc_points(curve_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert the output of ``build_score_curve`` to ROC points. Point 0 is the origin and has a null threshold."""
    origin_expr = (
        "explode(IF(points_so_far = 1, array(true, false), array(false))) AS is_origin"
    )
    tp = "IF(is_origin, 0, positives_so_far)"
    fp = "IF(is_origin, 0, negatives_so_far)"
    return curve_df.selectExpr("*", origin_expr).selectExpr(
        *by,
        "IF(is_origin, 0, points_so_far) AS point",
        "IF(is_origin, NULL, probability) AS threshold",
        f"{tp} AS tp",
        f"{fp} AS fp",
        f"{safe_divide(fp, 'negatives_total')} AS fpr",
        f"{safe_divide(tp, 'positives_total')} AS tpr",
    )


def compute_reliability_bins(
    curve_df: DataFrame, by: Sequence[str], bins: int = RELIABILITY_BINS
) -> DataFrame:
    """Compute the mean probability and observed rate per quantile bin from the output of ``build_score_curve``.

    Tied scores share a bin. Given n sorted scores, bin edge k is the score at position ``(n - 1) * k div bins``.
    An edge is below a score exactly when its position is below the score's first position, so the bin can be
    derived from the count of lower scores alone.
    """
    n = "(positives_total + negatives_total)"
    n_lower = f"({n} - positives_so_far - negatives_so_far)"
    binned_df = curve_df.selectExpr(
        "*", f"IF({n_lower} = 0, 0, ({bins} * {n_lower} - 1) div ({n} - 1)) AS bin"
    )
    n_rows = "(n_positive + n_negative)"
    mean_expr = clamp(
        f"sum(probability * {n_rows}) / sum({n_rows})",
        "min(probability)",
        "max(probability)",
    )
    return summarize(
        binned_df,
        [*by, "bin"],
        f"sum({n_rows}) AS n_rows",
        "min(probability) AS min_probability",
        "max(probability) AS max_probability",
        f"{mean_expr} AS mean_probability",
        f"sum(n_positive) / sum({n_rows}) AS observed_rate",
    )


def compute_calibration_error(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the expected calibration error (ECE) from the output of ``compute_reliability_bins``."""
    return summarize(
        bins,
        by,
        "sum(abs(mean_probability - observed_rate) * n_rows) / sum(n_rows) AS calibration_error",
    )


def approx_deciles(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the nine decile edges per group using a mergeable sketch, with a rank error of at most 0.0001."""
    quantiles = array_literal((decile / 10 for decile in range(1, 10)), "double")
    edges_expr = (
        f"percentile_approx(probability, {quantiles}, {SKETCH_ACCURACY}) AS edges"
    )
    sketch_df = summarize(scored_df, by, "count(*) AS n_rows", edges_expr)
    exploded_df = sketch_df.selectExpr("*", "posexplode(edges) AS (_at, edge)")
    return exploded_df.selectExpr(*by, "_at + 1L AS decile", "n_rows", "edge")


def approx_roc_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ROC-AUC per group to within 0.005, in a single pass that shuffles only quantile sketches.

    Each class is approximated by 256 quantiles. Regardless of skew or ties, the error in its CDF is at most
    1/512 plus the sketch error of 1/10,000, and the error in the AUC is at most twice that.
    """
    quantiles = array_literal(
        ((point + 0.5) / SKETCH_POINTS for point in range(SKETCH_POINTS)), "double"
    )
    neg_sketch, pos_sketch = (
        f"percentile_approx(IF(outcome = {label}, probability, NULL), {quantiles}, {SKETCH_ACCURACY})"
        for label in (0, 1)
    )
    sketch_df = summarize(
        scored_df,
        by,
        *CLASS_COUNT_EXPRS,
        f"concat({neg_sketch}, {pos_sketch}) AS points",
    )
    group_cols = [*by, "n_positive", "n_negative"]
    points_df = sketch_df.selectExpr(
        *group_cols, "posexplode_outer(points) AS (_at, point)"
    )
    count_prefix = f"count_if(_at < {SKETCH_POINTS}) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY point RANGE"
    ranked_df = points_df.selectExpr(
        "*",
        f"{count_prefix} UNBOUNDED PRECEDING) - {count_prefix} CURRENT ROW) / 2D AS negatives_beaten",
    )
    auc_expr = f"avg(IF(_at >= {SKETCH_POINTS}, negatives_beaten, NULL)) / {SKETCH_POINTS} AS roc_auc_estimate"
    return summarize(ranked_df, group_cols, auc_expr)
