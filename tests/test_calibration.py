"""Tests that calibration maps satisfy their defining properties."""

import numpy as np
import pytest

from tests.support import frame
from wardcast.queries import scores
from wardcast.sources.tables import SourceTables

SCHEMA = "part bigint, probability double, outcome bigint"


def reference_isotonic_fit(values, outcomes):
    """Compute isotonic regression with the max-min formula: the max over starts of the min mean over ends."""
    knots = np.unique(values)
    means = np.array(
        [
            [outcomes[(values >= a) & (values <= max(a, b))].mean() for b in knots]
            for a in knots
        ]
    )
    return knots, [means[: i + 1, i:].min(axis=1).max() for i in range(len(knots))]


def assert_gradient_vanishes(pdf):
    n_positives = pdf.outcome.sum()
    target = np.where(
        pdf.outcome == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(pdf) - n_positives + 2),
    )
    residual = pdf.calibrated_probability - target
    scaled = (pdf.probability - pdf.probability.mean()) / (np.ptp(pdf.probability) or 1)
    assert abs(residual.mean()) < 1e-10 and abs((residual * scaled).mean()) < 1e-10


def test_sigmoid_calibration_handles_failed_and_unlabelled_scores(spark, ward_folder):
    join_keys = ["model_name", "horizon_hours", "stay_id"]
    outcomes = (
        SourceTables(spark, ward_folder)
        .read("risk_scores")
        .select(*join_keys, "outcome")
    )
    calibrated = (
        scores.sigmoid_calibration(spark, ward_folder)
        .join(outcomes, join_keys)
        .toPandas()
    )
    assert len(calibrated) == 18 and calibrated[
        calibrated.calibrated_probability.isna()
    ].model_name.tolist() == ["ash"]
    for _, group in calibrated.dropna().groupby(join_keys[:2]):
        assert_gradient_vanishes(group)
