"""Model selection job: tune, evaluate and calibrate each model family, then explain and save the best model."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from wardcast.clinical import COMPOSITE_LABEL, MORTALITY_LABEL
from wardcast.functions.sql import union_with_source
from wardcast.models.calibrated import (
    CALIBRATION_FOLD,
    CalibratedModel,
    fit_and_calibrate,
)
from wardcast.models.learning import Examples, assign_splits, prepare_examples
from wardcast.models.predictors import RiskModel
from wardcast.models.scoring import score_predictors
from wardcast.models.search import TUNING_FOLD, SearchSpace, random_search, trial_table
from wardcast.models.shapley import compute_attributions
from wardcast.models.store import load_model, save_model
from wardcast.operators import explanations, metrics
from wardcast.operators.calibration import CALIBRATION_METHODS
from wardcast.operators.features import join_packed
from wardcast.operators.joins import spread
from wardcast.operators.metrics import METRIC_NAMES
from wardcast.operators.splits import sample_keys
from wardcast.plans.labelling import read_training_sets
from wardcast.session import run_concurrently
from wardcast.settings import Design, Windows
from wardcast.sources.delimited import write_csv
from wardcast.sources.scratch import materialize
from wardcast.sources.stages import StageStore
from wardcast.sources.tables import create_small_df

FOLDER = "model_selection"
BUNDLE = "model_bundle"
SEARCH_RECORDS = "search_records"
GROUP_COLUMNS = ["family", "stage"]
RESULT_SCHEMA = {
    **dict.fromkeys(GROUP_COLUMNS, "string"),
    **dict.fromkeys(("train_n", "test_n", "test_positives"), "bigint"),
    **dict.fromkeys(METRIC_NAMES, "double"),
    "is_best": "boolean",
}


@dataclass(frozen=True)
class ModelBundle:
    """The selected model, its calibrated version, and the test stays that downstream jobs explain and export.

    ``test_stays`` contains ``stay_id``, ``outcome``, the calibrated ``probability`` and both input arrays.
    """

    family: str
    target: str
    model: RiskModel
    calibrated: CalibratedModel
    test_stays: DataFrame

    def save(self, store: StageStore) -> None:
        """Atomically replace the stored bundle."""
        with store.replacing(BUNDLE) as bundle_store:
            run_concurrently(
                store.spark,
                lambda: save_model(store.spark, self.model, bundle_store.path("model")),
                lambda: self.calibrated.save(bundle_store.below("calibrated")),
                lambda: bundle_store.write(
                    "test_stays",
                    self.test_stays,
                    family=self.family,
                    target=self.target,
                ),
            )

    @classmethod
    def load(cls, store: StageStore) -> Self:
        """Load the bundle written by ``save``."""
        bundle_store = store.below(BUNDLE)
        test_stays_df = bundle_store.read("test_stays")
        metadata = bundle_store.stamp("test_stays")
        model = load_model(store.spark, bundle_store.path("model"))
        return cls(
            metadata["family"],
            metadata["target"],
            model,
            CalibratedModel.load(bundle_store.below("calibrated")),
            test_stays_df,
        )


def _score_test_set(
    examples: Examples,
    raw_models: dict[str, RiskModel],
    calibrated_models: dict[str, CalibratedModel],
) -> DataFrame:
    test_df = examples.test
    raw_scores_df = score_predictors(
        test_df,
        {family: model.predictor for family, model in raw_models.items()},
        "family",
    )
    calibrated_scores_df = union_with_source(
        "family",
        {family: model.score(test_df) for family, model in calibrated_models.items()},
    )
    scores_df = union_with_source(
        "stage",
        {
            "raw": raw_scores_df.selectExpr("family", "stay_id", "probability"),
            "calibrated": calibrated_scores_df,
        },
    )
    return scores_df.join(test_df.selectExpr("stay_id", "label AS outcome"), "stay_id")


def _compare_families(
    curve_df: DataFrame, examples: Examples, families: list[str]
) -> tuple[str, DataFrame]:
    """Return the best family by raw test ROC-AUC (ties broken by list order) and the metrics per family and stage."""
    metrics_by_group = {
        (row.family, row.stage): row.asDict()
        for row in metrics.compute_curve_metrics(curve_df, GROUP_COLUMNS).collect()
    }
    best_family = max(
        families, key=lambda family: metrics_by_group[family, "raw"]["roc_auc"] or 0.0
    )
    train_counts = examples.class_counts("train")
    test_counts = examples.class_counts("test")
    split_sizes = {
        "train_n": sum(train_counts),
        "test_n": sum(test_counts),
        "test_positives": test_counts[1],
    }
    rows = [
        {
            **metrics_by_group[family, stage],
            **split_sizes,
            "is_best": family == best_family,
        }
        for family in families
        for stage in ("raw", "calibrated")
    ]
    return best_family, create_small_df(curve_df.sparkSession, RESULT_SCHEMA, rows)


def _assign_splits(
    training_df: DataFrame, target: str, fold_counts: dict[str, int], design: Design
) -> DataFrame:
    """Assign each stay's split and folds, and flag the test stays sampled for explanation with ``is_explained``."""
    assignments_df = assign_splits(training_df, target, fold_counts, design)
    sample_df = sample_keys(
        assignments_df.where("split = 'test'"), design.explanation_sample, design.seed
    )
    flagged_df = assignments_df.join(
        sample_df.selectExpr("stay_id", "true AS is_explained"), "stay_id", "left"
    )
    return flagged_df.fillna(False, "is_explained")


def _write_global_explanations(
    model: RiskModel,
    test_df: DataFrame,
    sample_ids_df: DataFrame,
    output_store: StageStore,
) -> None:
    """Write the global explanation tables for a sample of test stays, which also serves as the background dataset."""
    sample_df = materialize(
        test_df.join(sample_ids_df, "stay_id", "left_semi").hint("rebalance")
    )
    attributions = compute_attributions(
        spread(sample_df, "stay_id"), model, sample_df
    ).materialized()
    importance_df = output_store.write(
        "importance", explanations.compute_global_importance(attributions)
    )
    output_store.write(
        "monitoring_importance",
        explanations.select_top_monitoring_features(importance_df),
    )
    output_store.write(
        "attribution_summary", explanations.build_attribution_summary(attributions)
    )
    output_store.write("dependence", explanations.build_dependence_table(attributions))


def run_model_selection(
    store: StageStore,
    windows: Windows = Windows(),
    target: str = COMPOSITE_LABEL,
    space: SearchSpace = SearchSpace(),
    calibration_method: str = "isotonic",
    design: Design = Design(),
    max_fits: int | None = None,
) -> DataFrame:
    """Compare model families on a shared split at the primary horizon, before and after calibration.

    Writes the split and fold assignments, trials, raw comparison, test scores, ROC points, reliability bins,
    the best model's explanation tables and the bundle. Test stays are used only to compute metrics and select
    the best family. Raises ``InsufficientDataError`` if a tuning fold would be missing a class.

    The search checkpoints each fit in the store and skips fits that a previous run completed on the same stays.
    A run that needs more than ``max_fits`` fits raises ``FitLimitReachedError`` after completing that many.
    """
    if (
        target not in (COMPOSITE_LABEL, MORTALITY_LABEL)
        or calibration_method not in CALIBRATION_METHODS
    ):
        raise ValueError(
            f"unknown target '{target}' or calibration method '{calibration_method}'"
        )
    spark = store.spark
    output_store = store.below(FOLDER)
    horizon = windows.primary_horizon
    training_df = read_training_sets(store, [horizon], windows.observation_hours)[
        horizon
    ]
    fold_counts = {TUNING_FOLD: space.folds, CALIBRATION_FOLD: design.calibration_folds}
    assignments_df = output_store.write(
        "assignments", _assign_splits(training_df, target, fold_counts, design)
    )
    examples = prepare_examples(training_df, target, fold_counts, assignments_df)

    trials = random_search(examples, space, store.path(SEARCH_RECORDS), max_fits)
    best_params = {
        trial.settings.family: trial.settings for trial in trials if trial.is_best
    }
    models_by_stage = fit_and_calibrate(
        examples, list(best_params.values()), calibration_method
    )
    raw_models, calibrated_models = (
        dict(zip(best_params, models)) for models in models_by_stage
    )

    scores_df = output_store.write(
        "test_scores", _score_test_set(examples, raw_models, calibrated_models)
    )
    curve_df = materialize(metrics.build_score_curve(scores_df, GROUP_COLUMNS))
    best_family, comparison_df = _compare_families(
        curve_df, examples, list(best_params)
    )

    best_scores_df = scores_df.where(
        f"family = '{best_family}' AND stage = 'calibrated'"
    ).drop(*GROUP_COLUMNS)
    test_stays_df = join_packed(
        examples.test.selectExpr("stay_id", "raw_values", "input_values"),
        best_scores_df,
    )
    run_concurrently(
        spark,
        lambda: write_csv(trial_table(spark, trials), output_store.path("trials.csv")),
        lambda: write_csv(
            comparison_df.where("stage = 'raw'").drop("stage"),
            output_store.path("comparison.csv"),
        ),
        lambda: output_store.write(
            "roc_points", metrics.compute_roc_points(curve_df, GROUP_COLUMNS)
        ),
        lambda: output_store.write(
            "reliability_bins",
            metrics.compute_reliability_bins(curve_df, GROUP_COLUMNS),
        ),
        lambda: _write_global_explanations(
            raw_models[best_family],
            examples.test,
            assignments_df.where("is_explained"),
            output_store,
        ),
        lambda: ModelBundle(
            best_family,
            target,
            raw_models[best_family],
            calibrated_models[best_family],
            test_stays_df,
        ).save(store),
    )
    return comparison_df
