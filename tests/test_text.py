"""Tests for feature type labels, number formatting and SQL literals."""

import numpy as np
import pytest

from tests.support import frame, collect_sorted
from wardcast.functions.sql import literal
from wardcast.functions.text import (
    feature_type,
    format_fixed_point,
    format_percent,
    format_value,
)


def evaluate_expression(spark, data_type, values, expression):
    return dict(
        frame(spark, f"x {data_type}", [(value,) for value in values])
        .selectExpr("x", expression)
        .collect()
    )


def test_feature_type_matches_exact_suffix(spark):
    expected = {
        "a_count": "measurement_frequency",
        "a_count_missing": "missingness_indicator",
        "a_COUNT": "clinical_or_static_value",
        "account": "clinical_or_static_value",
    }
    assert evaluate_expression(spark, "string", expected, feature_type("x")) == expected


def test_format_value_uses_fewer_decimals_for_larger_magnitudes(spark):
    expected = {
        100.5: "100 u",
        1234.5: "1234 u",
        99.96: "100.0 u",
        12.25: "12.2 u",
        0.125: "0.12 u",
        2.675: "2.67 u",
    }
    expected |= {
        12.250000000000002: "12.2 u",
        9.999999999999998: "10.0 u",
        -150.0: "-150 u",
        None: "Missing",
    }
    assert (
        evaluate_expression(
            spark, "double", expected, format_value("x", "false", "'u'")
        )
        == expected
    )
    assert evaluate_expression(
        spark, "double", [3.0], format_value("x", "true", "''")
    ) == {3.0: "3"}


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_format_fixed_point_matches_python_rounding(spark, decimals):
    half_steps = np.arange(4_000) * 0.5 / 10**decimals
    values = np.concatenate(
        [half_steps, np.nextafter(half_steps, 0), np.nextafter(half_steps, 1e9)]
    ).tolist()
    assert evaluate_expression(
        spark, "double", values, format_fixed_point("x", decimals)
    ) == {x: f"{x:.{decimals}f}" for x in values}


def test_format_percent(spark):
    expected = {
        0.875: "87.5%",
        0.0625: "6.2%",
        1.0: "100.0%",
        0.0005: "0.1%",
        1e-9: "0.0%",
        None: None,
    }
    assert (
        evaluate_expression(spark, "double", expected, format_percent("x")) == expected
    )


def test_literals_round_trip(spark):
    values = (
        "it's \\n ${spark.app.name} `é`\n😀",
        "",
        0.1,
        -1e-300,
        float("inf"),
        -(2**63),
        True,
        None,
    )
    assert collect_sorted(spark.range(1).selectExpr(*map(literal, values))) == [values]
