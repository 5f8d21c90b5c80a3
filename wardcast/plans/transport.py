"""Model transportability: leave-one-unit-out validation of how well a model generalizes to an unseen care unit."""

import numpy as np
from pyspark.sql import DataFrame

from wardcast.clinical import COMPOSITE_LABEL, UNKNOWN_UNIT
from wardcast.functions.numeric import sigmoid
from wardcast.functions.sql import array_literal, literal, summarize
from wardcast.models.logistic import LogisticParams, fit_logistic
from wardcast.models.scoring import batch_udf
from wardcast.models.training_rows import FitSpec, Holdout, TrainingRows
from wardcast.operators.features import MAX_LEVELS
from wardcast.operators.imputation import (
    filled,
    fit_out_of_fold_imputations,
    fit_out_of_fold_scalings,
    build_model_inputs,
)
from wardcast.operators.metrics import METRIC_NAMES, evaluate
from wardcast.plans.study import Study
from wardcast.sources.delimited import publish_report
from wardcast.sources.scratch import materialize
from wardcast.sources.stages import StageStore
from wardcast.sources.tables import collect_bounded

FOLDER = "unit_holdout"


def _score_leave_one_unit_out(
    stays_df: DataFrame, n_units: int, params: LogisticParams
) -> DataFrame:
    """Return ``stay_id``, ``label``, ``unit`` and the ``probability`` from a model trained on all other units.

    The stays are cached once, without imputation. Each fit imputes missing values with its own medians on read.
    """
    specs = fit_out_of_fold_imputations(stays_df, "unit", n_units)
    passthrough_columns = ("stay_id", "label", "unit")
    if not specs:
        return stays_df.selectExpr(*passthrough_columns, "double(NULL) AS probability")
    unimputed_df = build_model_inputs(
        stays_df, specs[0], passthrough_columns
    ).selectExpr(*passthrough_columns, "raw_values AS input_values")
    holdouts = [Holdout("unit", unit) for unit in range(n_units)]
    fill_values = np.array([spec.fill_values for spec in specs])
    scalings = dict(
        zip(holdouts, fit_out_of_fold_scalings(unimputed_df, "unit", fill_values))
    )
    with TrainingRows(unimputed_df, fill_values.shape[1], ["unit"]) as training_rows:
        fit_specs = [
            FitSpec(params, holdout)
            for holdout in holdouts
            if training_rows.class_counts(holdout).all()
        ]
        predictors = fit_logistic(
            training_rows, fit_specs, scalings, dict(zip(holdouts, fill_values))
        )
    predictors_by_unit = {
        fit_spec.holdout.fold: predictor
        for fit_spec, predictor in zip(fit_specs, predictors)
    }

    def predict_log_odds(inputs: np.ndarray, units: np.ndarray) -> np.ndarray:
        outputs = np.full((len(units), 1), np.nan)
        for unit in predictors_by_unit.keys() & set(units.tolist()):
            outputs[units == unit, 0] = predictors_by_unit[unit].raw_output(
                filled(inputs[units == unit], fill_values[unit])
            )
        return outputs

    log_odds_df = unimputed_df.withColumn(
        "_outputs", batch_udf(predict_log_odds, "unit")
    )
    return log_odds_df.selectExpr(
        *passthrough_columns, f"{sigmoid('nanvl(_outputs[0], NULL)')} AS probability"
    )


def run_unit_holdout(
    study: Study, store: StageStore, params: LogisticParams = LogisticParams()
) -> DataFrame:
    """Score each unit's stays with a model whose medians, scaling and weights are all fitted on the other units.

    The care unit is excluded from the features. All units share one value-count aggregation for medians, one
    aggregation for scaling and the same Newton passes, so the number of Spark jobs does not grow with the unit count.

    Writes the returned scores, plus a CSV of per-unit metrics. A unit gets null probabilities unless the other
    units together contain both classes.
    """
    output_store = store.below(FOLDER)
    units_df = study.cohort.selectExpr(
        "stay_id", f"coalesce(first_careunit, {literal(UNKNOWN_UNIT)}) AS care_unit"
    )
    labels_df = study.eligible.selectExpr(
        "stay_id", f"{COMPOSITE_LABEL} AS label"
    ).join(units_df, "stay_id")
    levels = {
        column: values
        for column, values in study.levels.items()
        if column != "first_careunit"
    }
    stays_df = materialize(
        study.matrix(levels).join(labels_df, "stay_id").hint("rebalance")
    )
    unit_summary_df = summarize(
        stays_df, ["care_unit"], "count(*) AS n_stays", "avg(label) AS positive_rate"
    )

    stay_counts = {
        row.care_unit: row.n_stays
        for row in sorted(collect_bounded(unit_summary_df, MAX_LEVELS, "care units"))
    }
    unit_names_expr = array_literal(stay_counts, "string")
    indexed_df = stays_df.selectExpr(
        "*", f"int(array_position({unit_names_expr}, care_unit)) - 1 AS unit"
    )
    predictions_df = _score_leave_one_unit_out(
        indexed_df, len(stay_counts), params
    ).selectExpr(
        "stay_id",
        f"{unit_names_expr}[unit] AS care_unit",
        f"label AS {COMPOSITE_LABEL}",
        f"{sum(stay_counts.values())}L - {array_literal(stay_counts.values(), 'bigint')}[unit] AS train_n",
        "probability",
    )
    scores_df = output_store.write("scores", predictions_df)
    evaluation_df = scores_df.where("probability IS NOT NULL").withColumnRenamed(
        COMPOSITE_LABEL, "outcome"
    )
    metrics_df = evaluate(evaluation_df, ["care_unit"]).select(
        "care_unit", *METRIC_NAMES
    )
    publish_report(
        unit_summary_df.join(metrics_df, "care_unit", "left"),
        output_store.path("metrics.csv"),
        ["care_unit"],
    )
    return scores_df
