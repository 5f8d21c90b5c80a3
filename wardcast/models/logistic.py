"""Class-balanced, L2-penalised logistic regression, solved by Newton's method in about ten passes."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer

from wardcast.models.predictors import LinearPredictor, as_matrix, expit
from wardcast.models.training_rows import FitSpec, Holdout, TrainingRows, outside
from wardcast.operators.imputation import Scaling, filled, fit_scalings

log = logging.getLogger(__name__)

STEP_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LogisticParams:
    """Logistic regression hyperparameters.

    The objective is ``c`` times the weighted log loss plus half the squared coefficients of the scaled features.
    Features at the indices in ``without`` are excluded and get a coefficient of 0.
    """

    family: ClassVar[str] = "logistic"
    c: float = 0.01
    max_iterations: int = 3_000
    without: tuple[int, ...] = ()


class _NewtonState:
    """Solver state for one fit: the best coefficients so far (intercept last) and the next step to try."""

    def __init__(self, fit: FitSpec, scaling: Scaling, class_weights: np.ndarray):
        self.fit = fit
        self.scaling = scaling
        self.class_weights = class_weights
        self.penalty = np.append(np.full(len(scaling.center), 1 / fit.settings.c), 0.0)
        self.point, self.step = np.zeros_like(self.penalty), np.zeros_like(self.penalty)
        self.free = np.delete(np.arange(len(self.penalty)), list(fit.settings.without))
        self.loss = np.inf
        self.iterations = 0
        self.converged = False

    @property
    def is_running(self) -> bool:
        return not self.converged and self.iterations < self.fit.settings.max_iterations

    def predictor(self) -> LinearPredictor:
        candidate = self.point + self.step
        return LinearPredictor(*self.scaling, candidate[:-1], float(candidate[-1]))

    def advance(self, derivatives: np.ndarray) -> None:
        """Accept the candidate point and compute the next Newton step, or halve the step if the loss increased."""
        self.iterations += 1
        candidate = self.point + self.step
        data_loss, gradient, packed_hessian = np.split(
            derivatives, [1, 1 + len(candidate)]
        )
        loss = data_loss[0] + self.penalty @ candidate**2 / 2
        if loss > self.loss * (1 + 1e-10):
            self.step = self.step / 2
            return
        lower = np.zeros((len(candidate), len(candidate)))
        lower[np.tri(len(candidate), dtype=bool)] = packed_hessian
        hessian = lower + np.tril(lower, -1).T + np.diag(self.penalty)
        self.point, self.loss = candidate, loss
        penalised_gradient = gradient + self.penalty * candidate
        free = self.free
        self.step[free] = -np.linalg.solve(
            hessian[np.ix_(free, free)], penalised_gradient[free]
        )
        self.converged = np.abs(self.step).max() < STEP_TOLERANCE


def _compute_loss_derivatives(
    predictor: LinearPredictor,
    inputs: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return a batch's weighted log loss, its gradient and the lower triangle of its Hessian as one flat array."""
    design = np.column_stack(
        [(inputs - predictor.center) / predictor.spread, np.ones(len(labels))]
    )
    log_odds = design @ np.append(predictor.coefficients, predictor.intercept)
    probability = expit(log_odds)
    loss = weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
    weighted_design = (
        design * np.sqrt(weights * probability * (1 - probability))[:, None]
    )
    packed_hessian = (weighted_design.T @ weighted_design)[
        np.tri(design.shape[1], dtype=bool)
    ]
    return np.concatenate(
        [[loss], weights * (probability - labels) @ design, packed_hessian]
    )


def _aggregate_derivatives(
    rows: TrainingRows, states: Sequence[_NewtonState], fill_values: Mapping
) -> np.ndarray:
    """Compute the loss and derivatives at each solver's candidate point in a single pass over the rows."""
    candidates = [
        (state.fit.holdout, state.predictor(), state.class_weights) for state in states
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            inputs = as_matrix(batch["input_values"])
            labels = batch["label"].to_numpy()
            for i, (holdout, predictor, class_weights) in enumerate(candidates):
                train_mask = (
                    holdout.admits(batch[holdout.column].to_numpy())
                    if holdout
                    else slice(None)
                )
                imputed = (
                    filled(inputs[train_mask], fill_values[holdout])
                    if holdout in fill_values
                    else inputs[train_mask]
                )
                derivatives = _compute_loss_derivatives(
                    predictor,
                    imputed,
                    labels[train_mask],
                    class_weights[labels[train_mask]],
                )
                sums[i] = sums.get(i, 0) + derivatives
        for i, derivatives in sums.items():
            yield pa.record_batch({"descent": [i], "sums": [derivatives]})

    partial_sums = rows.table.mapInArrow(
        aggregate_partition, "descent bigint, sums array<double>"
    )
    total = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    return as_matrix(
        partial_sums.groupBy("descent")
        .agg(total)
        .toArrow()
        .sort_by("descent")["sums"]
        .combine_chunks()
    )


def fit_logistic(
    rows: TrainingRows,
    fits: Sequence[FitSpec],
    scalings: Mapping[Holdout | None, Scaling] | None = None,
    fill_values: Mapping[Holdout | None, np.ndarray] | None = None,
) -> list[LinearPredictor]:
    """Fit all models to their unique minimum in shared passes, each with the scaling and class weights of its own rows.

    If the rows still have missing values, pass each holdout's ``fill_values`` and the ``scalings`` of the imputed data.
    """
    if scalings is None:
        holdouts = list(dict.fromkeys(fit.holdout for fit in fits))
        scalings = dict(
            zip(
                holdouts,
                fit_scalings(rows.table, rows.width, list(map(outside, holdouts))),
            )
        )
    states = [
        _NewtonState(fit, scalings[fit.holdout], rows.balanced_weights(fit.holdout))
        for fit in fits
    ]

    while running := [state for state in states if state.is_running]:
        for state, derivatives in zip(
            running, _aggregate_derivatives(rows, running, fill_values or {})
        ):
            state.advance(derivatives)

    for state in states:
        if not state.converged:
            log.warning(
                "%s has not converged in %d iterations",
                state.fit.settings,
                state.iterations,
            )
    return [state.predictor() for state in states]
