"""Monitoring, evaluation and calibration queries for risk scores logged by external models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.risk import is_valid_probability
from wardcast.operators import metrics, monitor
from wardcast.operators.calibration import CalibrationMaps, IsotonicMaps, SigmoidMaps
from wardcast.plans import validation
from wardcast.plans.validation import MODEL_KEY
from wardcast.settings import RiskBands
from wardcast.sources.stages import new_store
from wardcast.sources.tables import SourceTables

CALIBRATION_CUTOFF = datetime(2024, 1, 1)


def _load_scores(spark: SparkSession, folder: str) -> DataFrame:
    return SourceTables(spark, folder).read("risk_scores")


def _load_labelled_scores(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.filter_labelled_scores(_load_scores(spark, folder))


def risk_monitor(
    spark: SparkSession, folder: str, moderate: float = 0.3, high: float = 0.5
) -> DataFrame:
    """Rank scored stays per model and horizon, adding the risk band and formatted risk percentage."""
    return monitor.build_risk_ranking(
        _load_scores(spark, folder), MODEL_KEY, RiskBands(moderate, high)
    )


def risk_band_counts(
    spark: SparkSession, folder: str, moderate: float = 0.3, high: float = 0.5
) -> DataFrame:
    """Count stays per model and risk band, and flag the models that raise an alert."""
    return monitor.summarize_risk_bands(
        _load_scores(spark, folder), MODEL_KEY, RiskBands(moderate, high)
    )


def representative_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Select each model's highest-scoring true positive and lowest-scoring false negative for case review."""
    return monitor.select_representative_cases(_load_scores(spark, folder), MODEL_KEY)


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's confusion matrix and derived metrics at an alert threshold of 0.5."""
    return metrics.compute_threshold_metrics(
        _load_labelled_scores(spark, folder), MODEL_KEY
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trade-off between alert volume and recall at thresholds from 5% to 95%."""
    return metrics.sweep_thresholds(_load_labelled_scores(spark, folder), MODEL_KEY)


def exact_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's exact ROC-AUC, without binning the scores."""
    metrics_df = metrics.evaluate(_load_labelled_scores(spark, folder), MODEL_KEY)
    return metrics_df.selectExpr(*MODEL_KEY, "n_positive", "n_negative", "roc_auc")


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average precision and its lift over prevalence; only the lift is comparable across horizons."""
    metrics_df = metrics.evaluate(_load_labelled_scores(spark, folder), MODEL_KEY)
    return metrics_df.selectExpr(
        *MODEL_KEY, "n_rows", "positive_rate AS prevalence", "pr_auc", "lift"
    )


def roc_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's full ROC curve, with one point per distinct score."""
    return metrics.compute_roc_points(
        metrics.build_score_curve(_load_labelled_scores(spark, folder), MODEL_KEY),
        MODEL_KEY,
    )


def reliability_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's predicted and observed risk by score decile to assess calibration."""
    return metrics.compute_reliability_bins(
        metrics.build_score_curve(_load_labelled_scores(spark, folder), MODEL_KEY),
        MODEL_KEY,
    )


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Publish six metrics for each logged model and flag the best model per horizon."""
    return validation.run_model_comparison(
        _load_scores(spark, folder), new_store(spark, "comparison")
    )


def metrics_by_care_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each logged model's metrics per care unit."""
    return validation.metrics_by_care_unit(
        _load_scores(spark, folder), SourceTables(spark, folder).read("icustays")
    )


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each model's monthly ROC-AUC to within 0.005, for score logs too large to sort routinely."""
    monthly_df = _load_labelled_scores(spark, folder).selectExpr(
        "*", "trunc(CAST(scored_at AS DATE), 'MONTH') AS score_month"
    )
    return metrics.approx_roc_auc(monthly_df, [*MODEL_KEY, "score_month"])


def approx_score_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the edges of each model's ten reliability bins with a quantile sketch."""
    return metrics.approx_deciles(_load_labelled_scores(spark, folder), MODEL_KEY)


def _calibrate_scores(
    scores_df: DataFrame, calibrator_cls: type[CalibrationMaps]
) -> DataFrame:
    calibrator = calibrator_cls.fit(
        metrics.filter_labelled_scores(scores_df), MODEL_KEY
    )
    return calibrator.apply(
        scores_df.where(is_valid_probability("probability")).selectExpr(
            *MODEL_KEY, "stay_id", "probability"
        )
    )


def isotonic_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid score with its probability after per-model isotonic calibration."""
    return _calibrate_scores(_load_scores(spark, folder), IsotonicMaps)


def sigmoid_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid score with its probability after per-model sigmoid calibration (safer with few outcomes)."""
    return _calibrate_scores(_load_scores(spark, folder), SigmoidMaps)


def calibration_before_after(
    spark: SparkSession, folder: str, cutoff: datetime = CALIBRATION_CUTOFF
) -> DataFrame:
    """Fit isotonic calibration on scores before ``cutoff`` and compare raw and calibrated metrics on later scores."""
    return validation.run_calibration_evaluation(
        _load_scores(spark, folder), cutoff, new_store(spark, "calibration")
    )


def paired_auc_test(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ROC-AUC difference and its 95% margin of error for each pair of models on their shared stays."""
    return metrics.paired_auc_test(
        _load_labelled_scores(spark, folder), ["horizon_hours"]
    )
