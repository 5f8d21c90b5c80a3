"""Queries that prepare training data, and fit, tune and calibrate models on it."""

from contextlib import suppress
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from wardcast.clinical import CATEGORICAL_COLUMNS, COMPOSITE_LABEL, MORTALITY_LABEL
from wardcast.errors import (
    InsufficientDataError,
    FitLimitReachedError,
    StageFailedError,
)
from wardcast.functions.sql import literal
from wardcast.models.boosting import Boosted
from wardcast.models.calibrated import CALIBRATION_FOLD, cross_fit
from wardcast.models.forest import Forest
from wardcast.models.learning import (
    Examples,
    ModelParams,
    assign_splits,
    fit_model,
    prepare_examples,
)
from wardcast.models.logistic import LogisticParams
from wardcast.models.scoring import score, with_raw_outputs
from wardcast.models.search import (
    GRIDS,
    TUNING_FOLD,
    SearchSpace,
    fit_table,
    random_search,
    refit_winners,
    trial_table,
)
from wardcast.models.shapley import compute_tree_attributions
from wardcast.models.store import save_fill_values, save_model
from wardcast.operators import imputation, labels
from wardcast.operators.features import (
    CategoryLevels,
    explode_features,
    unpivot_predictors,
    unpack_predictors,
)
from wardcast.plans import deployment, selection
from wardcast.plans.ablation import FeatureGroups, run_ablation
from wardcast.plans.featurization import MATRIX, stay_buckets
from wardcast.plans.horizons import run_horizon_sensitivity
from wardcast.plans.labelling import read_training_sets, run_labelling
from wardcast.plans.run import Run
from wardcast.plans.selection import RESULT_SCHEMA, SEARCH_RECORDS, run_model_selection
from wardcast.plans.study import Study
from wardcast.plans.transport import run_unit_holdout
from wardcast.session import map_concurrently, run_concurrently
from wardcast.settings import (
    CALIBRATION_FOLDS,
    GO_LIVE,
    TUNING_FOLDS,
    Design,
    OutcomePatterns,
)
from wardcast.sources.scratch import materialize, new_scratch_path
from wardcast.sources.stages import StageStore, new_store
from wardcast.sources.tables import SourceTables, create_small_df

ATTRIBUTION_SCHEMA = {
    "stay_id": "bigint",
    "feature": "string",
    **dict.fromkeys(("input_value", "attribution", "base_value", "log_odds"), "double"),
}
RISK_LIST_SCHEMA = {
    "display_id": "string",
    "stay_id": "bigint",
    COMPOSITE_LABEL: "bigint",
    "family": "string",
    "calibrated_probability": "double",
}

# Study variant: narrower outcome definitions, a larger test split and only the logistic model.
NARROW_OUTCOMES = OutcomePatterns(
    vasopressor="norepinephrine|vasopressin", ventilation="^invasive vent"
)
VARIANT_DESIGN = Design(
    test_share=Fraction(1, 4), calibration_folds=4, explanation_sample=500, seed=7
)


def _stage_training_tables(
    study: Study, levels: CategoryLevels, store: StageStore | None = None
) -> StageStore:
    """Build the feature matrix and labels from the source tables and write them to ``store`` (default: a new one)."""
    store, matrix_df = store or new_store(
        study.sources.spark, "training"
    ), unpack_predictors(study.matrix(levels))
    metadata = {"observation_window_hours": study.windows.observation_hours}
    run_concurrently(
        store.spark,
        lambda: store.write(
            MATRIX, matrix_df, buckets=stay_buckets(study.cohort), **metadata
        ),
        lambda: run_labelling(study, store),
    )
    return store


def _prepare_cohort_examples(study: Study, levels: CategoryLevels) -> Examples:
    """Build examples for the whole cohort, with every eligible stay in the 'train' split and no holdout."""
    labels_df = study.eligible.selectExpr("stay_id", f"{COMPOSITE_LABEL} AS label")
    stays_df = study.matrix(levels).join(labels_df, "stay_id", "left")
    return Examples.of(
        materialize(
            stays_df.selectExpr("*", "IF(label IS NULL, 'censored', 'train') AS split")
        )
    )


def _prepare_split_examples(
    spark: SparkSession, folder: str, target: str = COMPOSITE_LABEL, **folds: int
) -> Examples:
    study = Study.at(spark, folder)
    eligible_df = study.eligible
    matrix_df, splits = run_concurrently(
        spark,
        lambda: materialize(study.matrix(study.levels)),
        lambda: assign_splits(eligible_df, target, folds),
    )
    return prepare_examples(matrix_df, target, folds, splits)


def _fit_and_score(examples: Examples, settings: ModelParams | None) -> DataFrame:
    """Fit and save a model, then score all rows. Scores are null if no model can be fitted."""
    if settings is None or not examples.can_train():
        return examples.rows.selectExpr(
            "*", "double(NULL) AS probability", "bigint(NULL) AS prediction"
        )
    spark = examples.rows.sparkSession
    model = fit_model(examples, settings)
    save_model(spark, model, new_scratch_path(spark, f"{settings.family}-model"))
    return score(examples.rows, model.predictor)


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predictors and both labels for every stay with a known 24-hour outcome."""
    study = Study.at(spark, folder)
    (stays_df,) = read_training_sets(
        _stage_training_tables(study, {}), [study.windows.primary_horizon]
    ).values()
    long_df = unpivot_predictors(
        stays_df, ["stay_id", "subject_id", MORTALITY_LABEL, COMPOSITE_LABEL]
    )
    return long_df.selectExpr(
        "stay_id",
        "subject_id",
        "feature",
        "feature_value",
        MORTALITY_LABEL,
        COMPOSITE_LABEL,
    )


def imputation_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return each predictor's fill value: the exact median over the training stays, or 0."""
    study = Study.at(spark, folder)
    imputer = imputation.fit_imputation(
        labels.build_training_set(study.matrix(study.levels), study.eligible)
    )
    return save_fill_values(new_store(spark, "imputation"), imputer).where(
        f"NOT endswith(feature, '{imputation.FLAG}')"
    )


def imputed_matrix(
    spark: SparkSession, folder: str, store: StageStore | None = None
) -> DataFrame:
    """Return every stay's predictors imputed with the training medians, plus missing-value flags.

    Fill values are saved for all model inputs; the returned rows exclude the one-hot indicators.
    """
    study = Study.at(spark, folder)
    examples = _prepare_cohort_examples(study, study.levels)
    save_fill_values(store or new_store(spark, "imputation"), examples.inputs)
    inputs_df = examples.rows.selectExpr(
        "stay_id", "split = 'train' AS is_fit", "input_values"
    )
    long_df = explode_features(
        inputs_df,
        ["stay_id", "is_fit"],
        examples.inputs.features,
        imputed_value="input_values",
    )
    return long_df.where(
        " AND ".join(
            f"NOT startswith(feature, '{column}_')" for column in CATEGORICAL_COLUMNS
        )
    )


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the imputed predictors as z-scores, using the mean and standard deviation of the training stays."""
    examples = _prepare_cohort_examples(Study.at(spark, folder), {})
    scaled_expr = imputation.fit_scaling(
        examples.train, len(examples.inputs.features)
    ).applied_to("input_values")
    scaled_df = examples.rows.selectExpr(
        "stay_id", "split = 'train' AS is_fit", f"{scaled_expr} AS scaled"
    )
    return explode_features(
        scaled_df,
        ["stay_id", "is_fit"],
        examples.inputs.features,
        scaled_value="scaled",
    )


def approx_imputation_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate predictor medians for each horizon's population in a single pass, without a sort."""
    study = Study.at(spark, folder)
    eligible_df = study.label_table.where("eligible = 1").selectExpr(
        "stay_id", "horizon_hours"
    )
    matrix_df = study.matrix()
    return imputation.approx_medians(
        matrix_df.join(eligible_df, "stay_id"), "horizon_hours", study.windows.horizons
    )


def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a class-balanced, regularised logistic regression on all eligible stays and score the whole cohort."""
    study = Study.at(spark, folder)
    scored_df = _fit_and_score(
        _prepare_cohort_examples(study, study.levels), LogisticParams()
    )
    return scored_df.selectExpr("stay_id", "split = 'train' AS is_fit", "probability")


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a class-balanced random forest of 200 trees on the train split and score the train and test splits."""
    scored_df = _fit_and_score(_prepare_split_examples(spark, folder), Forest())
    return scored_df.selectExpr(
        "stay_id", f"label AS {COMPOSITE_LABEL}", "split", "probability"
    )


def boosted_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 400 gradient-boosted trees on the train split and score the train and test splits."""
    scored_df = _fit_and_score(_prepare_split_examples(spark, folder), Boosted())
    return scored_df.selectExpr(
        "stay_id", f"label AS {COMPOSITE_LABEL}", "split", "probability", "prediction"
    )


def mortality_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the logistic model's regularisation for mortality within the horizon, refit, and score both splits."""
    examples = _prepare_split_examples(
        spark, folder, MORTALITY_LABEL, **{TUNING_FOLD: TUNING_FOLDS}
    )
    best_params = None
    if examples.can_train(TUNING_FOLDS):
        trials = random_search(
            examples, SearchSpace({LogisticParams: GRIDS[LogisticParams]})
        )
        best_params = next(trial.settings for trial in trials if trial.is_best)
    c_expr = f"double({literal(best_params.c if best_params else None)}) AS chosen_c"
    return _fit_and_score(examples, best_params).selectExpr(
        "stay_id", f"label AS {MORTALITY_LABEL}", "split", c_expr, "probability"
    )


def hyperparameter_search(
    spark: SparkSession,
    folder: str,
    space: SearchSpace = SearchSpace(),
    store: StageStore | None = None,
) -> DataFrame:
    """Cross-validate up to 15 hyperparameter sets per model family, then refit and save each family's best model.

    If ``store`` is given, the search resumes from its checkpoints.
    """
    examples, store = _prepare_split_examples(
        spark, folder, **{TUNING_FOLD: space.folds}
    ), store or new_store(spark, "search")
    if not examples.can_train(space.folds):
        return trial_table(spark, [])
    trials = random_search(examples, space, store.path(SEARCH_RECORDS))
    best_models = refit_winners(examples, trials)
    map_concurrently(
        spark,
        lambda family: save_model(spark, best_models[family], store.path(family)),
        best_models,
    )
    return trial_table(spark, trials)


def resumable_search(
    spark: SparkSession,
    folder: str,
    space: SearchSpace = SearchSpace(),
    store: StageStore | None = None,
) -> DataFrame:
    """Interrupt a search halfway through the tree model fits, resume it, and return the record of every fit.

    The resumed run depends only on the source tables, the settings and the store.
    """
    checkpoint_path = (store or new_store(spark, "search")).path(SEARCH_RECORDS)

    def run_search(max_fits: int | None = None) -> DataFrame:
        examples = _prepare_split_examples(spark, folder, **{TUNING_FOLD: space.folds})
        can_search = examples.can_train(space.folds)
        return fit_table(
            spark,
            (
                random_search(examples, space, checkpoint_path, max_fits)
                if can_search
                else []
            ),
        )

    candidates = space.candidates()
    n_tree_fits = space.folds * sum(
        not isinstance(params, LogisticParams) for params in candidates
    )
    with suppress(FitLimitReachedError):
        run_search(max_fits=space.folds * len(candidates) - n_tree_fits // 2)
    return run_search()


def cross_fitted_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate the logistic model on three training folds and return each stay's per-fold and mean probabilities."""
    examples = _prepare_split_examples(
        spark, folder, **{CALIBRATION_FOLD: CALIBRATION_FOLDS}
    )
    if examples.can_train(CALIBRATION_FOLDS):
        per_fold_df = cross_fit(examples, [LogisticParams()])[0].fold_probabilities(
            examples.rows
        )
    else:
        fold_expr = f"explode(sequence(0L, {CALIBRATION_FOLDS - 1}L)) AS fold"
        per_fold_df = examples.rows.selectExpr(
            "*", fold_expr, "double(NULL) AS score", "double(NULL) AS fold_probability"
        )
    return per_fold_df.selectExpr(
        "stay_id",
        "fold",
        f"label AS {COMPOSITE_LABEL}",
        f"IF(split = 'test', 'test', IF(fold = {CALIBRATION_FOLD}, 'held_out', 'fit')) AS stay_role",
        "score",
        "fold_probability",
        "avg(fold_probability) OVER (PARTITION BY stay_id) AS calibrated_probability",
    )


def fitted_model_attributions(
    spark: SparkSession, folder: str, settings: Boosted = Boosted()
) -> DataFrame:
    """Fit and save the boosted model, then decompose each labelled stay's log-odds into Shapley values."""
    examples = _prepare_split_examples(spark, folder)
    if not examples.can_train():
        return create_small_df(spark, ATTRIBUTION_SCHEMA)
    model = fit_model(examples, settings)
    save_model(spark, model, new_scratch_path(spark, "boosted-model"))
    scored_df = with_raw_outputs(examples.rows, [model.predictor]).selectExpr(
        "*", "_outputs[0] AS log_odds"
    )
    return (
        compute_tree_attributions(scored_df, model)
        .long(also=["log_odds"])
        .selectExpr(*ATTRIBUTION_SCHEMA)
    )


def horizon_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Report the population and holdout metrics of the same boosted model at the 24, 36 and 48-hour horizons."""
    study = Study.at(spark, folder)
    return run_horizon_sensitivity(_stage_training_tables(study, study.levels))


def model_selection_job(
    spark: SparkSession,
    folder: str,
    space: SearchSpace = SearchSpace(),
    store: StageStore | None = None,
) -> DataFrame:
    """Tune, evaluate and calibrate three model families, then explain and save the best model.

    The result is empty if there are too few stays. If ``store`` is given, the search resumes from its checkpoints.
    """
    study = Study.at(spark, folder)
    try:
        return run_model_selection(
            _stage_training_tables(study, study.levels, store), space=space
        )
    except InsufficientDataError:
        return create_small_df(spark, RESULT_SCHEMA)


def _is_insufficient_data_error(error: StageFailedError) -> bool:
    return error.stage == "model_selection" and isinstance(
        error.__cause__, InsufficientDataError
    )


def full_run(
    spark: SparkSession, folder: str, store: StageStore | None = None, **settings
) -> DataFrame:
    """Run every stage and return the exported risk list with its crosswalk, or no rows if there are too few stays.

    ``settings`` are passed to ``Run``. If ``store`` is given, the search resumes from its checkpoints.
    """
    try:
        return Run(
            Study.at(spark, folder), store or new_store(spark, "run"), **settings
        ).execute()
    except StageFailedError as error:
        if _is_insufficient_data_error(error):
            return create_small_df(spark, RISK_LIST_SCHEMA)
        raise


def configured_study(
    spark: SparkSession,
    folder: str,
    families: tuple[type, ...] = (LogisticParams,),
    design: Design = VARIANT_DESIGN,
    patterns: OutcomePatterns = NARROW_OUTCOMES,
) -> DataFrame:
    """Run a study variant through model selection and return each stay's split assignments and test score."""
    store = new_store(spark, "study")
    space = SearchSpace(
        {family: GRIDS[family] for family in families}, seed=design.seed
    )
    run = Run(
        Study(SourceTables(spark, folder), patterns=patterns),
        store,
        space=space,
        design=design,
    )
    selection_store = store.below(selection.FOLDER)
    try:
        run.execute(["extraction", "featurization", "labelling", "model_selection"])
        test_scores_df = (
            store.below(selection.BUNDLE)
            .read("test_stays")
            .select("stay_id", "probability")
        )
    except StageFailedError as error:
        if not _is_insufficient_data_error(error):
            raise
        test_scores_df = create_small_df(
            spark, {"stay_id": "bigint", "probability": "double"}
        )
    assignment_columns = (
        "stay_id",
        COMPOSITE_LABEL,
        "split",
        CALIBRATION_FOLD,
        "is_explained",
    )
    scored_df = selection_store.read("assignments").join(
        test_scores_df, "stay_id", "left"
    )
    return scored_df.selectExpr(
        *assignment_columns, "probability AS calibrated_probability"
    )


def unit_holdout_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Score each care unit's stays with a logistic model fitted only on the other units (leave-one-unit-out)."""
    return run_unit_holdout(Study.at(spark, folder), new_store(spark, "units"))


def feature_group_ablation(
    spark: SparkSession,
    folder: str,
    groups: FeatureGroups | None = None,
    go_live: datetime = GO_LIVE,
) -> DataFrame:
    """Score stays from ``go_live`` onward with logistic models that each omit one feature group, e.g. lab results."""
    return run_ablation(
        Study.at(spark, folder), new_store(spark, "ablation"), go_live, groups
    )


def new_stay_scoring(
    spark: SparkSession,
    folder: str,
    go_live: datetime = GO_LIVE,
    settings: Boosted = Boosted(),
) -> DataFrame:
    """Train and package a calibrated boosted model on stays before ``go_live``, then score later stays with it.

    If there are too few training stays, no package is built and the later stays are returned with null scores.
    """
    study = Study.at(spark, folder)
    store = new_store(spark, "deployment")
    try:
        deployment.build_model_package(study, go_live, settings).save(store)
    except InsufficientDataError:
        unscored_df = deployment.build_features_since(study, go_live).select(
            "stay_id", "n_imputed"
        )
        result_df = unscored_df.unionByName(
            create_small_df(spark, deployment.SCORE_SCHEMA), allowMissingColumns=True
        )
        return store.write(deployment.NEW_SCORES, result_df)
    return deployment.score_new_stays(study, store, go_live)
