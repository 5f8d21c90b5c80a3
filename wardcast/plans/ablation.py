"""Feature ablation: refit the model without each feature group and evaluate it on a temporal holdout."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from wardcast.clinical import COMPOSITE_LABEL, STATISTICS
from wardcast.functions.sql import array_literal, literal
from wardcast.models.learning import Examples, fit_predictors
from wardcast.models.logistic import LogisticParams
from wardcast.models.scoring import score_predictors
from wardcast.models.training_rows import FitSpec
from wardcast.operators.imputation import COUNT, FLAG
from wardcast.operators.metrics import METRIC_NAMES, evaluate
from wardcast.operators.readings import Signal
from wardcast.plans.study import Study
from wardcast.sources.delimited import publish_report
from wardcast.sources.scratch import materialize
from wardcast.sources.stages import StageStore
from wardcast.sources.tables import create_small_df

FOLDER = "ablation"
GROUP_COLUMN = "dropped_group"

# The full model, which drops no features and is the baseline for all comparisons.
BASELINE_GROUP = "none"

# Maps each group name to a predicate that tests whether a feature name belongs to the group.
FeatureGroups = Mapping[str, Callable[[str], bool]]


def build_clinical_feature_groups(signals: Sequence[Signal]) -> FeatureGroups:
    """Return the default feature groups: monitoring frequency, care unit, vital signs and lab results."""

    def make_source_predicate(
        table: str, *derived_features: str
    ) -> Callable[[str], bool]:
        signal_names = (
            signal.feature_name for signal in signals if signal.linksto == table
        )
        predictors = {
            f"{name}_{statistic}" for name in signal_names for statistic in STATISTICS
        } | set(derived_features)
        return lambda feature: feature.removesuffix(FLAG) in predictors

    return {
        "monitoring": lambda feature: feature.endswith((COUNT, FLAG)),
        "care_unit": lambda feature: feature.startswith("first_careunit_"),
        "vitals": make_source_predicate("chartevents", "shock_index"),
        "labs": make_source_predicate("labevents"),
    }


def temporal_split(study: Study, cutoff: datetime) -> Examples:
    """Split eligible stays into 'train' (outcome known before ``cutoff``) and 'test' (admitted at or after it)."""
    cutoff_literal = f"TIMESTAMP_NTZ '{cutoff}'"
    split_expr = f"CASE WHEN prediction_end < {cutoff_literal} THEN 'train' WHEN intime >= {cutoff_literal} THEN 'test' END AS split"
    eligible_df = study.label_table.where(
        f"horizon_hours = {study.windows.primary_horizon} AND eligible = 1"
    )
    splits_df = eligible_df.selectExpr(
        "stay_id", f"{COMPOSITE_LABEL} AS label", split_expr
    ).where("split IS NOT NULL")
    return Examples.of(
        materialize(study.matrix(study.levels).join(splits_df, "stay_id"))
    )


def run_ablation(
    study: Study,
    store: StageStore,
    cutoff: datetime,
    groups: FeatureGroups | None = None,
    params: LogisticParams = LogisticParams(),
) -> DataFrame:
    """Score stays admitted from ``cutoff`` on with the full model and one ablated model for each of ``groups``.

    All models are trained on the same earlier stays and share their passes over the data. Writes the returned
    scores, plus a CSV of each model's metrics and their differences from the baseline. Probabilities are null
    unless the training set contains both classes.
    """
    output_store = store.below(FOLDER)
    examples = temporal_split(study, cutoff)
    groups = {
        BASELINE_GROUP: lambda _: False,
        **(build_clinical_feature_groups(study.signals) if groups is None else groups),
    }
    if examples.can_train():
        features = examples.inputs.features
        dropped_indices = (
            tuple(i for i, name in enumerate(features) if in_group(name))
            for in_group in groups.values()
        )
        predictors = fit_predictors(
            examples,
            [FitSpec(replace(params, without=indices)) for indices in dropped_indices],
        )
        predictions_df = score_predictors(
            examples.test, dict(zip(groups, predictors)), GROUP_COLUMN
        )
    else:
        group_expr = f"explode({array_literal(groups, 'string')}) AS {GROUP_COLUMN}"
        predictions_df = examples.test.selectExpr(
            "*", group_expr, "double(NULL) AS probability"
        )
    train_size_expr = f"{literal(sum(examples.class_counts('train')))} AS train_n"
    scores_df = output_store.write(
        "scores",
        predictions_df.selectExpr(
            GROUP_COLUMN,
            "stay_id",
            f"label AS {COMPOSITE_LABEL}",
            train_size_expr,
            "probability",
        ),
    )

    evaluation_df = scores_df.where("probability IS NOT NULL").withColumnRenamed(
        COMPOSITE_LABEL, "outcome"
    )
    groups_df = create_small_df(
        store.spark,
        {GROUP_COLUMN: "string"},
        ({GROUP_COLUMN: group} for group in groups),
    )
    difference_exprs = (
        f"{m} - max(IF({GROUP_COLUMN} = '{BASELINE_GROUP}', {m}, NULL)) OVER () AS {m}_difference"
        for m in METRIC_NAMES
    )
    metrics_df = groups_df.join(
        evaluate(evaluation_df, [GROUP_COLUMN]), GROUP_COLUMN, "left"
    ).selectExpr(GROUP_COLUMN, *METRIC_NAMES, *difference_exprs)
    publish_report(metrics_df, output_store.path("metrics.csv"), [GROUP_COLUMN])
    return scores_df
