"""Jobs that evaluate externally trained models, using either their logged scores or the stored models."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wardcast.clinical import COMPOSITE_LABEL, UNKNOWN_UNIT
from wardcast.functions.numeric import round_double
from wardcast.models.scoring import score_predictors
from wardcast.operators import metrics
from wardcast.operators.calibration import CALIBRATION_METHODS
from wardcast.operators.joins import skew_aware_join
from wardcast.operators.metrics import METRIC_NAMES
from wardcast.plans.study import Study
from wardcast.sources.delimited import publish_report
from wardcast.sources.scratch import materialize
from wardcast.sources.stages import StageStore

MODEL_KEY = ("model_name", "horizon_hours")

# Round computed scores before ranking so that floating-point error does not break ties.
SCORE_DECIMALS = 12


def run_model_comparison(scores: DataFrame, store: StageStore) -> DataFrame:
    """Compare the logged models on six metrics, flag the best per horizon, and publish a CSV report."""
    metrics_df = metrics.evaluate(metrics.filter_labelled_scores(scores), MODEL_KEY)
    comparison_df = metrics.mark_best(
        metrics_df.selectExpr(*MODEL_KEY, "n_rows", *METRIC_NAMES),
        ["horizon_hours"],
        "model_name",
    )
    return publish_report(
        comparison_df, store.path("logged_model_comparison.csv"), MODEL_KEY
    )


def metrics_by_care_unit(scores: DataFrame, icustays: DataFrame) -> DataFrame:
    """Compute each logged model's metrics per care unit, since overall metrics can hide poor results in one unit."""
    care_units = icustays.selectExpr("stay_id", "first_careunit AS care_unit")
    unit_scores = skew_aware_join(
        metrics.filter_labelled_scores(scores), care_units, "stay_id", "left"
    ).fillna(UNKNOWN_UNIT, "care_unit")
    group_cols = [*MODEL_KEY, "care_unit"]
    metrics_df = metrics.evaluate(unit_scores, group_cols)
    return metrics_df.selectExpr(
        *group_cols, "n_rows", "positive_rate", "mean_probability", *METRIC_NAMES
    )


def run_calibration_evaluation(
    scores: DataFrame,
    cutoff: datetime,
    store: StageStore,
    method: str = "isotonic",
    group_cols: Sequence[str] = MODEL_KEY,
) -> DataFrame:
    """Fit calibration on the scores before ``cutoff`` and evaluate the later scores with and without it.

    Writes reliability bins for the raw and calibrated stages. Models without scores on both sides of the cutoff are omitted.
    """
    labelled_scores = metrics.filter_labelled_scores(scores)
    before_cutoff = f"scored_at < TIMESTAMP_NTZ '{cutoff}'"
    calibrator = CALIBRATION_METHODS[method].fit(
        labelled_scores.where(before_cutoff), group_cols
    )
    holdout_scores = calibrator.apply(
        labelled_scores.where(f"NOT {before_cutoff}"), name="mapped"
    ).where("mapped IS NOT NULL")
    stack_expr = f"stack(2, 'raw', probability, 'calibrated', {round_double('mapped', SCORE_DECIMALS)}) AS (stage, staged)"
    stacked_scores = holdout_scores.selectExpr("*", stack_expr).selectExpr(
        *group_cols, "stage", "staged AS probability", "outcome"
    )

    stage_group_cols = [*group_cols, "stage"]
    curve = materialize(metrics.build_score_curve(stacked_scores, stage_group_cols))
    bins = store.write(
        "calibration_trial_bins",
        metrics.compute_reliability_bins(curve, stage_group_cols),
    )
    metrics_df = metrics.compute_curve_metrics(curve, stage_group_cols).selectExpr(
        *stage_group_cols, "n_rows", *METRIC_NAMES
    )
    return metrics_df.join(
        metrics.compute_calibration_error(bins, stage_group_cols), stage_group_cols
    )


def run_backtest(study: Study) -> DataFrame:
    """Evaluate every stored model on the eligible stays of each horizon, with no training or holdout split."""
    models = {"linear": study.linear_model, **study.tree_models}
    predictors = {name: model.predictor for name, model in models.items()}
    scores = score_predictors(study.inputs(study.linear_model.inputs), predictors)
    labelled_scores = scores.join(
        study.label_table.where("eligible = 1"), "stay_id"
    ).selectExpr(
        *MODEL_KEY,
        f"{round_double('probability', SCORE_DECIMALS)} AS probability",
        f"{COMPOSITE_LABEL} AS outcome",
    )
    metrics_df = metrics.evaluate(labelled_scores, MODEL_KEY)
    return metrics_df.selectExpr(
        *MODEL_KEY, "n_rows", "positive_rate", *METRIC_NAMES, "lift"
    )
