"""Tests for post-prediction analyses against hand-computed results: lead times, risk curves and input drift."""

import math
from datetime import date

import pytest

from tests.support import at, frame, collect_sorted
from wardcast.operators.drift import compute_input_drift
from wardcast.operators.survival import compute_risk_curves
from wardcast.queries import explanations


def test_warning_lead_times_match_expected_values(spark, ward_folder):
    result = (
        explanations.warning_lead_times(spark, ward_folder)
        .where("horizon_hours = 48")
        .drop("horizon_hours")
    )
    # Stay 31 dies at hour 40 with no alert. Stay 71 is ventilated at 20, and stay 51 is treated again at 30 and 54.
    assert collect_sorted(result) == [
        ("any", False, 2, 1, 0.5, 14, 14, 14),
        ("any", True, 1, 1, 1, 24, 24, 24),
        ("death", False, 1, 0, 0, None, None, None),
        ("vasopressor", True, 1, 1, 1, 24, 24, 24),
        ("ventilation", False, 1, 1, 1, 14, 14, 14),
        ("ventilation", True, 1, 1, 1, 48, 48, 48),
    ]


def test_censored_stay_remains_at_risk_until_censoring_time(spark):
    observations = [
        (0.25, 1),
        (0.5, 0),
        (1.0, 1),
        (1.0, 0),
        (2.5, 1),
        (2.5, 1),
        (9.0, 0),
        (-1.0, 0),
    ]
    rows = [("a", *observation) for observation in observations] + [("b", 1.5, 1)]
    curves = compute_risk_curves(
        frame(spark, "band string, hours double, event bigint", rows), ["band"], 3
    )
    first_hour_risk = 1 - 6 / 7 * 4 / 5
    assert collect_sorted(curves) == [
        ("a", 1, 7, 2, 2, pytest.approx(first_hour_risk)),
        ("a", 2, 3, 0, 0, pytest.approx(first_hour_risk)),
        ("a", 3, 3, 2, 0, pytest.approx(1 - (1 - first_hour_risk) / 3)),
        ("b", 1, 1, 0, 0, 0),
        ("b", 2, 1, 1, 0, 1),
        ("b", 3, 0, 0, 0, 1),
    ]


def population_stability_index(*bin_proportions):
    return sum(
        (current - baseline) * math.log(current / baseline)
        for current, baseline in bin_proportions
    )


def test_input_drift_for_binary_constant_and_all_null_baseline_features(spark):
    baseline = [(at(-1), [float(i == 0), 5.0, None]) for i in range(4)]
    january_rows = [(at(0), [1.0, 5.0, None]), (at(743.9), [0.0, 5 + 1e-12, 2.0])]
    rows = [*baseline, *january_rows, (at(744), [None, 4.0, None])]
    stays = frame(spark, "intime timestamp_ntz, raw_values array<double>", rows)
    features = ["a", "b", "c"]
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    epsilon = 1e-4
    assert collect_sorted(compute_input_drift(stays, features, at(0))) == [
        (
            "a",
            january,
            4,
            2,
            0,
            0,
            pytest.approx(population_stability_index((0.5, 0.75), (0.5, 0.25))),
        ),
        (
            "a",
            february,
            4,
            1,
            0,
            1,
            pytest.approx(
                population_stability_index(
                    (1, epsilon), (epsilon, 0.75), (epsilon, 0.25)
                )
            ),
        ),
        ("b", january, 4, 2, 0, 0, 0),
        (
            "b",
            february,
            4,
            1,
            0,
            0,
            pytest.approx(population_stability_index((1, epsilon), (epsilon, 1))),
        ),
        (
            "c",
            january,
            4,
            2,
            1,
            0.5,
            pytest.approx(population_stability_index((0.5, 1), (0.5, epsilon))),
        ),
        ("c", february, 4, 1, 1, 1, 0),
    ]
    assert compute_input_drift(stays, features, at(-5)).isEmpty()
