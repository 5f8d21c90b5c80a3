"""Model training pipeline: train/test split, fold assignment, imputation and learner dispatch."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from wardcast.errors import InsufficientDataError
from wardcast.models.binning import BinnedRows
from wardcast.models.boosting import Boosted, fit_boosted
from wardcast.models.forest import Forest, fit_forests
from wardcast.models.logistic import LogisticParams, fit_logistic
from wardcast.models.predictors import Predictor, RiskModel
from wardcast.models.training_rows import FitSpec, Holdout, TrainingRows
from wardcast.operators.audits import require_disjoint_patients
from wardcast.operators.features import join_packed
from wardcast.operators.imputation import InputSpec, fit_imputation, build_model_inputs
from wardcast.operators.splits import stratified_folds, stratified_split
from wardcast.session import map_concurrently
from wardcast.settings import Design
from wardcast.sources.scratch import materialize

ModelParams = LogisticParams | Forest | Boosted


def _require_both_classes(rows: TrainingRows, fits: Sequence[FitSpec]) -> TrainingRows:
    if any(rows.class_counts(fit.holdout).min() == 0 for fit in fits):
        raise InsufficientDataError(
            "a model cannot be fitted without training stays of both classes"
        )
    return rows


@dataclass(frozen=True)
class Examples:
    """A split and imputed dataset, ready for training.

    ``rows`` has ``stay_id``, ``label``, ``split``, a column per entry of ``folds`` and the two input
    arrays. ``counts`` holds the number of stays by split and label.
    """

    rows: DataFrame
    inputs: InputSpec
    folds: Mapping[str, int]
    counts: Mapping[tuple[str, int], int]

    @classmethod
    def of(cls, stays: DataFrame, folds: Mapping[str, int] | None = None) -> "Examples":
        """Impute a packed feature matrix with ``label``, ``split`` and fold columns, using train-split medians."""
        folds = dict(folds or {})
        input_spec = fit_imputation(stays.where("split = 'train'"))
        rows = materialize(
            build_model_inputs(stays, input_spec, ("stay_id", "label", "split", *folds))
        )
        counts = {
            (split, label): n
            for split, label, n in rows.groupBy("split", "label").count().collect()
        }
        return cls(rows, input_spec, folds, counts)

    @property
    def train(self) -> DataFrame:
        """The train split, which is the only data that may be used for fitting."""
        return self.rows.where("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The held-out test split."""
        return self.rows.where("split = 'test'")

    def training_rows(self, fits: Sequence[FitSpec]) -> TrainingRows:
        """Prepare the train split for ``fits``; raise if any fit would not see both classes."""
        return _require_both_classes(
            TrainingRows(self.train, len(self.inputs.features), self.folds), fits
        )

    def class_counts(self, split: str) -> tuple[int, int]:
        """Return the negative and positive counts in ``split``."""
        return self.counts.get((split, 0), 0), self.counts.get((split, 1), 0)

    def can_train(self, min_per_class: int = 1) -> bool:
        """Return whether the train split has at least ``min_per_class`` stays of each class."""
        return min(self.class_counts("train")) >= min_per_class


def assign_splits(
    stays: DataFrame,
    target: str,
    folds: Mapping[str, int] | None = None,
    design: Design = Design(),
) -> DataFrame:
    """Return ``stay_id``, ``subject_id``, ``target``, ``split`` and the fold columns; raise if a patient is in both splits."""
    labels_df = materialize(stays.selectExpr("stay_id", "subject_id", target))
    assignments = materialize(
        stratified_split(
            labels_df, target, test_share=design.test_share, seed=design.seed
        )
    )
    require_disjoint_patients(assignments)
    for fold_column, n_folds in (folds or {}).items():
        assignments = materialize(
            stratified_folds(assignments, target, n_folds, fold_column, design.seed)
        )
    return assignments


def prepare_examples(
    training_set: DataFrame,
    target: str,
    folds: Mapping[str, int] | None = None,
    assignments: DataFrame | None = None,
) -> Examples:
    """Split a training set stratified by ``target``, assign folds, and impute using only the train split.

    If ``assignments`` holds the result of ``assign_splits``, ``training_set`` does not need labels.
    """
    assignments = (
        assign_splits(training_set, target, folds)
        if assignments is None
        else assignments
    )
    labels_and_splits = assignments.selectExpr(
        "stay_id", f"{target} AS label", "split", *(folds or ())
    )
    return Examples.of(join_packed(training_set, labels_and_splits), folds)


def group_fits_by_shared_passes(fits: Sequence[FitSpec]) -> list[list[FitSpec]]:
    """Deduplicate fits and group those that share data passes: all logistic, all boosted, and forests by lineage."""
    groups = defaultdict(list)
    for fit in dict.fromkeys(fits):
        groups[
            (
                fit.settings.lineage
                if isinstance(fit.settings, Forest)
                else fit.settings.family
            )
        ].append(fit)
    return list(groups.values())


def run_fits(
    examples: Examples,
    fits: Sequence[FitSpec],
    on_fitted: Callable[[dict[FitSpec, Predictor]], None],
) -> None:
    """Run groups of fits concurrently on the train split, passing results to ``on_fitted`` as they complete."""
    tree_holdouts = [
        fit.holdout for fit in fits if not isinstance(fit.settings, LogisticParams)
    ]
    with (
        examples.training_rows(fits) as rows,
        BinnedRows(rows, tree_holdouts) if tree_holdouts else nullcontext() as binned,
    ):

        def fit_group(group: list[FitSpec]) -> None:
            match group[0].settings:
                case LogisticParams():
                    on_fitted(dict(zip(group, fit_logistic(rows, group))))
                case Forest():
                    on_fitted(fit_forests(binned, group, examples.inputs.features))
                case Boosted():
                    for fitted in fit_boosted(binned, group):
                        on_fitted(fitted)

        map_concurrently(
            examples.rows.sparkSession, fit_group, group_fits_by_shared_passes(fits)
        )


def fit_predictors(examples: Examples, fits: Sequence[FitSpec]) -> list[Predictor]:
    """Return the fitted predictor for each entry of ``fits``, in order."""
    fitted = {}
    run_fits(examples, fits, fitted.update)
    return [fitted[fit] for fit in fits]


def fit_model(examples: Examples, settings: ModelParams) -> RiskModel:
    """Fit one model on the full train split."""
    return RiskModel(examples.inputs, *fit_predictors(examples, [FitSpec(settings)]))


def fit_boosted_per_population(
    populations: Sequence[Examples], settings: Boosted
) -> list[RiskModel]:
    """Fit the same model as ``fit_model`` for each population, sharing the data passes of a single fit.

    Populations may differ in their stays, labels and features. Shorter feature vectors are padded with constants,
    which no tree can split on.
    """
    if not populations:
        return []
    n_features = max(len(examples.inputs.features) for examples in populations)
    padded_expr = f"concat(input_values, array_repeat(0D, {n_features} - size(input_values))) AS input_values"
    population_dfs = (
        examples.train.selectExpr(
            "stay_id", "label", f"{population_id} AS population", padded_expr
        )
        for population_id, examples in enumerate(populations)
    )
    fits = [
        FitSpec(settings, Holdout("population", population_id, inverted=True))
        for population_id in range(len(populations))
    ]
    combined_rows = _require_both_classes(
        TrainingRows(
            reduce(DataFrame.union, population_dfs), n_features, ["population"]
        ),
        fits,
    )
    with (
        combined_rows as rows,
        BinnedRows(rows, (fit.holdout for fit in fits)) as binned,
    ):
        (fitted,) = fit_boosted(binned, fits)
    return [
        RiskModel(examples.inputs, fitted[fit])
        for examples, fit in zip(populations, fits)
    ]
