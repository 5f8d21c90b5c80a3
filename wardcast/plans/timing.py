"""Alert timing analysis: hourly risk replay, warning lead times and deterioration curves."""

from pyspark.sql import DataFrame

from wardcast.clinical import COMPOSITE_LABEL, OUTCOMES
from wardcast.functions.sql import literal, summarize
from wardcast.functions.time import hours_between
from wardcast.models.predictors import RiskModel
from wardcast.models.scoring import score
from wardcast.operators import survival, trends
from wardcast.operators.features import build_feature_matrix
from wardcast.operators.imputation import build_model_inputs
from wardcast.operators.monitor import with_risk_category
from wardcast.operators.ordering import exact_quantiles
from wardcast.operators.readings import stats_from_totals
from wardcast.operators.trends import AS_OF_COLUMN
from wardcast.plans.study import Study
from wardcast.settings import RiskBands
from wardcast.sources.scratch import materialize

LEAD_QUANTILES = {
    "lead_q1_hours": 0.25,
    "lead_median_hours": 0.5,
    "lead_q3_hours": 0.75,
}


def replay_hourly_risk(
    study: Study, model: RiskModel, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Compute each stay's point-in-time risk after each observation hour, using only readings stored by then.

    Readings are aggregated once. Only the totals are replicated for each later hour, after their final shuffle.
    """
    observation_hours = study.windows.observation_hours
    key_columns = ["stay_id", AS_OF_COLUMN]
    totals_df = materialize(
        trends.aggregate_totals_by_arrival(
            study.timed_readings("storetime"), observation_hours
        )
    )
    arrivals_df = trends.repartition_by_stay(totals_df, observation_hours)
    stay_hours_df = study.cohort.selectExpr(
        "stay_id", f"explode(sequence(1L, {observation_hours}L)) AS {AS_OF_COLUMN}"
    )
    stats_df = stats_from_totals(
        trends.compute_as_of_totals(arrivals_df, observation_hours), AS_OF_COLUMN
    )
    matrix_df = build_feature_matrix(
        stay_hours_df,
        stats_df,
        study.demographics,
        study.signals,
        model.inputs.levels(),
        key_columns,
    )
    scores_df = with_risk_category(
        score(
            build_model_inputs(matrix_df, model.inputs, key_columns), model.predictor
        ),
        bands,
    )
    with_backlog_df = scores_df.join(
        trends.compute_reading_backlog(arrivals_df, observation_hours),
        key_columns,
        "left",
    ).fillna(0, ["n_known", "n_pending"])
    return with_backlog_df.select(
        *key_columns, "n_known", "n_pending", "probability", "risk_category"
    )


def compute_lead_times(study: Study, model: RiskModel) -> DataFrame:
    """Compute deterioration and warning counts, recall and lead times by horizon, outcome and prior treatment.

    The outcome 'any' uses each stay's first event. A stay is ``already_treated`` if a treatment started by the
    end of the observation window, which makes its deterioration easier to predict.
    """
    warnings_df = score(study.inputs(model.inputs), model.predictor).selectExpr(
        "stay_id", "prediction = 1 AS warned"
    )
    first_treatment_df = summarize(
        study.treatments, ["stay_id"], "min(event_time) AS first_treated"
    )
    time_exprs = {outcome: f"{outcome}_time" for outcome in OUTCOMES}
    time_exprs["any"] = f"least({', '.join(time_exprs.values())})"
    map_entries = ", ".join(
        f"{literal(outcome)}, {time_expr}" for outcome, time_expr in time_exprs.items()
    )
    events_df = materialize(
        study.label_table.where(f"{COMPOSITE_LABEL} = 1")
        .join(warnings_df, "stay_id")
        .join(first_treatment_df, "stay_id", "left")
        .selectExpr("*", f"explode(map({map_entries})) AS (outcome, at)")
        .where("at IS NOT NULL")
        .selectExpr(
            "horizon_hours",
            "outcome",
            "coalesce(first_treated <= prediction_start, false) AS already_treated",
            f"IF(warned, {hours_between('prediction_start', 'at')}, NULL) AS lead_hours",
        )
    )
    group_columns = ["horizon_hours", "outcome", "already_treated"]
    counts_df = summarize(
        events_df, group_columns, "count(*) AS n_stays", "count(lead_hours) AS n_warned"
    )
    quartiles_df = exact_quantiles(
        events_df, group_columns, "lead_hours", LEAD_QUANTILES
    )
    return counts_df.selectExpr("*", "n_warned / n_stays AS recall").join(
        quartiles_df, group_columns, "left"
    )


def compute_deterioration_curves(
    study: Study, model: RiskModel, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Estimate the cumulative incidence of deterioration per risk category and hour of the longest horizon.

    Stays that ended early are censored at the end of their follow-up, whereas the labels exclude them.
    """
    horizon = max(study.windows.horizons)
    categorized_df = with_risk_category(
        score(study.inputs(model.inputs), model.predictor), bands
    )
    follow_up_df = survival.compute_follow_up(
        study.label_table.where(f"horizon_hours = {horizon}")
    )
    return survival.compute_risk_curves(
        follow_up_df.join(categorized_df, "stay_id"), ["risk_category"], horizon
    )
