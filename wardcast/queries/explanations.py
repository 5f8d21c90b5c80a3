"""Queries that score the cohort with the stored models and explain their predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardcast.clinical import COMPOSITE_LABEL
from wardcast.functions.sql import union_with_source, summarize
from wardcast.models import shapley
from wardcast.models.scoring import score, score_predictors, with_probability
from wardcast.operators import display, drift, explanations, monitor, splits
from wardcast.operators.explanations import Attributions
from wardcast.operators.features import explode_features
from wardcast.operators.imputation import build_model_inputs as inputs_from_matrix
from wardcast.plans import dashboard, timing, validation
from wardcast.plans.cases import run_case_explanations
from wardcast.plans.export import CROSSWALK, Export, run_export
from wardcast.plans.study import Study
from wardcast.plans.validation import MODEL_KEY
from wardcast.settings import GO_LIVE
from wardcast.sources.scratch import materialize
from wardcast.sources.stages import new_store


def _explode_model_inputs(study: Study) -> DataFrame:
    spec = study.linear_model.inputs
    return explode_features(
        study.inputs(spec),
        ["stay_id"],
        spec.features,
        raw_value="raw_values",
        input_value="input_values",
    )


def _build_glossary(study: Study) -> DataFrame:
    return display.feature_glossary(
        study.sources.spark, study.linear_model.inputs.features, study.signals
    )


def _compute_linear_attributions(study: Study) -> Attributions:
    """Compute the linear model's attributions, using the whole cohort as the background dataset."""
    inputs = materialize(study.inputs(study.linear_model.inputs))
    return shapley.compute_linear_attributions(inputs, study.linear_model, inputs)


def _compute_boosted_attributions(study: Study) -> Attributions:
    model = study.boosted_model.on_used_features()
    return shapley.compute_tree_attributions(study.inputs(model.inputs), model)


def _compute_attributions_by_model(
    study: Study, with_linear: bool
) -> dict[str, Attributions]:
    """Compute attributions for each model, reusing one materialized feature matrix."""
    models = {
        name: model.on_used_features() for name, model in study.tree_models.items()
    }
    if with_linear:
        models["linear"] = study.linear_model
    matrix = materialize(study.matrix(study.linear_model.inputs.levels()))
    inputs = {
        name: inputs_from_matrix(matrix, model.inputs) for name, model in models.items()
    }
    return {
        name: shapley.compute_attributions(inputs[name], model, inputs[name])
        for name, model in models.items()
    }


def model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and imputed value of every stored-model input feature for each stay."""
    return _explode_model_inputs(Study.at(spark, folder))


def linear_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort stay's log-odds, probability and prediction from the stored linear model."""
    study = Study.at(spark, folder)
    model = study.linear_model
    return score(study.inputs(model.inputs), model.predictor).withColumnRenamed(
        "raw_output", "margin"
    )


def tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort stay's raw output, probability and prediction from each stored tree model."""
    study = Study.at(spark, folder)
    predictors = {name: model.predictor for name, model in study.tree_models.items()}
    return score_predictors(study.inputs(study.linear_model.inputs), predictors)


def stored_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the externally trained stored models on this cohort at each horizon."""
    return validation.run_backtest(Study.at(spark, folder))


def hourly_risk_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the boosted model's risk score after each of the first six hours, using the data stored by then."""
    study = Study.at(spark, folder)
    return timing.replay_hourly_risk(study, study.boosted_model.on_used_features())


def warning_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the boosted model's recall and warning lead time in hours for each deterioration type."""
    study = Study.at(spark, folder)
    return timing.compute_lead_times(study, study.boosted_model.on_used_features())


def deterioration_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly cumulative deterioration risk for each of the boosted model's risk categories."""
    study = Study.at(spark, folder)
    return timing.compute_deterioration_curves(
        study, study.boosted_model.on_used_features()
    )


def input_drift(
    spark: SparkSession, folder: str, baseline_end: datetime = GO_LIVE
) -> DataFrame:
    """Measure the monthly drift of each stored-model input against the stays before ``baseline_end``."""
    study = Study.at(spark, folder)
    spec = study.linear_model.inputs
    stays = study.inputs(spec).join(study.cohort.select("stay_id", "intime"), "stay_id")
    return drift.compute_input_drift(stays, spec.features, baseline_end)


def top_risk_lookup(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Return score, risk category and inputs for each logged model's top twenty cohort stays, or for ``wanted`` stays."""
    study = Study.at(spark, folder)
    scores = study.sources.read("risk_scores").join(
        study.cohort, "stay_id", "left_semi"
    )
    selected_stays = materialize(
        monitor.with_risk_category(monitor.select_stays(scores, MODEL_KEY, wanted))
    )
    spec = study.linear_model.inputs
    scored_inputs = (
        study.narrowed_to(selected_stays).inputs(spec).join(selected_stays, "stay_id")
    )
    key_cols = (*MODEL_KEY, "stay_id")
    risk_cols = ("risk_rank", "probability", "risk_category")
    exploded_df = explode_features(
        scored_inputs,
        [*key_cols, *risk_cols],
        spec.features,
        raw_value="raw_values",
        input_value="input_values",
    )
    return exploded_df.selectExpr(
        *key_cols, "feature", *risk_cols, "raw_value", "input_value"
    )


def linear_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's contribution to each stay's linear-model log-odds, relative to the cohort mean."""
    return _compute_linear_attributions(Study.at(spark, folder)).long("scaled_value")


def tree_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact Shapley values per stay and stored tree model, for the features that the model splits on."""
    attributions_by_model = _compute_attributions_by_model(
        Study.at(spark, folder), with_linear=False
    )
    return union_with_source(
        "model_name",
        {
            name: attributions.long()
            for name, attributions in attributions_by_model.items()
        },
    )


def global_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each stored model's features by mean absolute Shapley value over the cohort."""
    attributions_by_model = _compute_attributions_by_model(
        Study.at(spark, folder), with_linear=True
    )
    return union_with_source(
        "model_name",
        {
            name: explanations.compute_global_importance(attributions)
            for name, attributions in attributions_by_model.items()
        },
    )


def explanation_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the cohort stays in the reproducible random sample of 2,000 used to reduce explanation cost."""
    return splits.mark_sample(Study.at(spark, folder).cohort.selectExpr("stay_id"))


def sampled_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the boosted model's feature importance using only the explanation sample."""
    study = Study.at(spark, folder)
    sample_attributions = _compute_boosted_attributions(
        study.narrowed_to(splits.sample_keys(study.cohort))
    ).long()
    return summarize(
        sample_attributions,
        ["feature"],
        "count(*) AS n_sampled",
        "avg(abs(attribution)) AS mean_abs_shap_estimate",
    )


def monitoring_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linear model's top ten features that reflect monitoring practice rather than patient condition."""
    return explanations.select_top_monitoring_features(
        explanations.compute_global_importance(
            _compute_linear_attributions(Study.at(spark, folder))
        )
    )


def attribution_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHAP summary plot data for all stays and the linear model's top twenty features."""
    return explanations.build_attribution_summary(
        _compute_linear_attributions(Study.at(spark, folder)), "scaled_value"
    )


def dependence_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the boosted model's dependence plot data for blood pressure, respiration, lactate and verbal response."""
    return explanations.build_dependence_table(
        _compute_boosted_attributions(Study.at(spark, folder)).materialized()
    )


def feature_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """List the stored models' features with their display labels and the number of stays missing each one."""
    study = Study.at(spark, folder)
    return display.feature_dictionary(
        _explode_model_inputs(study), _build_glossary(study)
    )


def feature_display(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stay's raw feature values, formatted for the patient view."""
    study = Study.at(spark, folder)
    formatted_df = display.with_display_text(
        _explode_model_inputs(study), _build_glossary(study)
    )
    return formatted_df.selectExpr("stay_id", "feature", "label", "unit", "value_text")


def local_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stay's top twelve features by absolute boosted-model attribution, formatted for the patient view."""
    study = Study.at(spark, folder)
    return explanations.compute_local_contributions(
        _compute_boosted_attributions(study), _build_glossary(study)
    )


def risk_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Select the top five risk-increasing and top five risk-decreasing features from each stay's top twelve."""
    return explanations.select_risk_drivers(local_contributions(spark, folder))


def waterfall_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linear model's waterfall plot data, from the cohort's mean log-odds to each stay's log-odds."""
    return explanations.build_waterfall_table(
        _compute_linear_attributions(Study.at(spark, folder))
    )


def patient_waterfalls(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stay's waterfall plot data for the patient view: ten labelled bars from the boosted model."""
    study = Study.at(spark, folder)
    return display.with_label(
        explanations.build_waterfall_table(_compute_boosted_attributions(study)),
        _build_glossary(study),
    )


def case_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return waterfalls for the boosted model's most confident true positive and false negative at 24 hours."""
    study = Study.at(spark, folder)
    model = study.boosted_model.on_used_features()
    positive_study = study.narrowed_to(study.eligible.where(f"{COMPOSITE_LABEL} = 1"))
    stays = with_probability(
        positive_study.inputs(model.inputs), model.predictor
    ).selectExpr("*", "1L AS outcome")
    return run_case_explanations(materialize(stays), model, new_store(spark, "cases"))


def _export_cohort(spark: SparkSession, folder: str) -> tuple[Export, DataFrame]:
    """Score the whole cohort with the stored boosted model and return a new export and its private crosswalk."""
    study = Study.at(spark, folder)
    store = new_store(spark, "export")
    model = study.boosted_model
    stays = materialize(with_probability(study.inputs(model.inputs), model.predictor))
    return run_export(stays, model, study.signals, store), store.read(CROSSWALK)


def dashboard_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cohort with boosted-model scores and reconcile the export using its private crosswalk."""
    export, crosswalk = _export_cohort(spark, folder)
    return export.reconciliation(crosswalk, "lactate_last")


def export_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cohort and build the dashboard overview using only the exported data."""
    export, _ = _export_cohort(spark, folder)
    return dashboard.build_overview(export)


def alert_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cohort and list each High-risk patient's risk drivers using only the exported data."""
    export, _ = _export_cohort(spark, folder)
    return dashboard.PatientViews.of(
        export, dashboard.build_monitor_list(export).where("risk_category = 'High'")
    ).factors()
