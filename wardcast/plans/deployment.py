"""Model deployment: build a model package from historical stays and use it to score new admissions."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame

from wardcast.clinical import COMPOSITE_LABEL
from wardcast.errors import MissingTableError, InsufficientDataError
from wardcast.functions.risk import risk_category
from wardcast.functions.sql import array_literal
from wardcast.models.boosting import Boosted
from wardcast.models.calibrated import (
    CALIBRATION_FOLD,
    CalibratedModel,
    fit_and_calibrate,
)
from wardcast.models.learning import prepare_examples
from wardcast.models.predictors import RiskModel
from wardcast.models.scoring import with_probability
from wardcast.models.shapley import compute_tree_attributions
from wardcast.models.store import load_model, save_model
from wardcast.operators.features import PREDICTORS, CategoryLevels
from wardcast.operators.imputation import build_model_inputs
from wardcast.operators.labels import select_eligible_labels
from wardcast.operators.splits import stratified_folds
from wardcast.plans.study import Study
from wardcast.settings import Design, RiskBands
from wardcast.sources import files
from wardcast.sources.scratch import materialize
from wardcast.sources.stages import StageStore, require_matching_window

PACKAGE, NEW_SCORES = "package", "new_stay_scores"
MANIFEST_FILE = "package.json"
SCORE_SCHEMA = {
    **dict.fromkeys(("stay_id", "n_imputed"), "bigint"),
    **dict.fromkeys(("probability", "calibrated_probability"), "double"),
    **dict.fromkeys(("risk_category", "top_feature"), "string"),
}


@dataclass(frozen=True)
class ModelPackage:
    """All artifacts needed for scoring. The model's input spec holds its category levels and imputation medians."""

    observation_hours: int
    model: RiskModel
    calibrated: CalibratedModel

    def save(self, store: StageStore) -> None:
        """Atomically replace the stored package."""
        with store.replacing(PACKAGE) as package_store:
            save_model(store.spark, self.model, package_store.path("model"))
            self.calibrated.save(package_store.below("calibrated"))
            manifest = {
                "observation_window_hours": self.observation_hours,
                "levels": self.model.inputs.levels(),
            }
            files.write_record(store.spark, package_store.path(MANIFEST_FILE), manifest)

    @classmethod
    def load(cls, store: StageStore, observation_hours: int) -> Self:
        """Load the saved package. Raises if it is missing or was built for a different observation window."""
        package_store = store.below(PACKAGE)
        manifest = files.read_json_record(
            store.spark, package_store.path(MANIFEST_FILE)
        )
        if manifest is None:
            raise MissingTableError(f"no model package is stored in {store.folder}")
        require_matching_window(
            manifest, observation_hours, f"the package in {store.folder}"
        )
        model = load_model(store.spark, package_store.path("model"))
        return cls(
            observation_hours,
            model,
            CalibratedModel.load(package_store.below("calibrated")),
        )


def build_model_package(
    study: Study,
    cutoff: datetime,
    params: Boosted = Boosted(),
    design: Design = Design(),
) -> ModelPackage:
    """Fit category levels, medians, a model and its calibration on stays whose outcome was known before ``cutoff``.

    Raises ``InsufficientDataError`` if a calibration fold would be missing a class.
    """
    closed_labels_df = study.label_table.where(
        f"prediction_end < TIMESTAMP_NTZ '{cutoff}'"
    )
    train_labels_df = materialize(
        select_eligible_labels(
            closed_labels_df, study.windows.primary_horizon
        ).selectExpr("*", "'train' AS split")
    )
    assignments_df = stratified_folds(
        train_labels_df,
        COMPOSITE_LABEL,
        design.calibration_folds,
        CALIBRATION_FOLD,
        design.seed,
    )
    train_study = study.narrowed_to(train_labels_df)
    fold_counts = {CALIBRATION_FOLD: design.calibration_folds}
    examples = prepare_examples(
        materialize(train_study.matrix(train_study.levels)),
        COMPOSITE_LABEL,
        fold_counts,
        materialize(assignments_df),
    )
    if not examples.can_train(design.calibration_folds):
        raise InsufficientDataError(
            "every calibration fold needs stays of both classes"
        )
    (model,), (calibrated_model,) = fit_and_calibrate(examples, [params])
    return ModelPackage(study.windows.observation_hours, model, calibrated_model)


def build_features_since(
    study: Study, since: datetime, levels: CategoryLevels | None = None
) -> DataFrame:
    """Build packed features for stays admitted at or after ``since``. ``n_imputed`` counts the missing values."""
    matrix_df = study.narrowed_to(
        study.cohort.where(f"intime >= TIMESTAMP_NTZ '{since}'")
    ).matrix(levels)
    return matrix_df.selectExpr(
        "*",
        f"bigint(size(filter({PREDICTORS}, _value -> _value IS NULL))) AS n_imputed",
    )


def score_new_stays(
    study: Study, store: StageStore, since: datetime, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Write and return the raw and calibrated risk, risk category and top feature of stays admitted from ``since`` on.

    Scoring relies only on the package in ``store``: nothing is fitted and no outcomes are read.
    """
    package = ModelPackage.load(store, study.windows.observation_hours)
    model, spec = package.model, package.model.inputs
    inputs_df = materialize(
        build_model_inputs(
            build_features_since(study, since, spec.levels()),
            spec,
            ["stay_id", "n_imputed"],
        )
    )
    attributions_df = compute_tree_attributions(
        with_probability(inputs_df, model.predictor), model
    ).rows
    top_index_expr = "array_min(transform(attributions, (_share, _at) -> struct(-abs(_share) AS size, _at AS at))).at"
    scores_df = attributions_df.selectExpr(
        "*",
        f"{array_literal(spec.features, 'string')}[{top_index_expr}] AS top_feature",
    )
    scores_df = scores_df.join(package.calibrated.score(inputs_df), "stay_id")
    categorized_df = scores_df.selectExpr(
        "*", f"{risk_category('calibrated_probability', bands)} AS risk_category"
    )
    return store.write(NEW_SCORES, categorized_df.select(*SCORE_SCHEMA))
