"""Tests for cohort selection and stay labelling against hand-computed results."""

import pytest

from tests.support import at, collect_sorted
from tests.ward import BIG_ID
from wardcast.plans.study import Study
from wardcast.settings import Windows

CENSORED = (0, 0)
NEGATIVE = (0, 1)
POSITIVE = (1, 1)


@pytest.fixture(scope="module")
def labels(ward):
    return {(row.stay_id, row.horizon_hours): row for row in ward.label_table.collect()}


def test_first_stay_is_selected_before_length_of_stay_filter(ward):
    expected = [
        (11, 60),
        (31, 12),
        (41, 30),
        (51, 60),
        (61, 20),
        (71, 20),
        (BIG_ID, 12),
    ]
    assert collect_sorted(ward.cohort, "stay_id", "los_hours") == expected


def test_demographics_require_matching_patient_and_admission(ward):
    assert [stay_id for (stay_id,) in collect_sorted(ward.demographics, "stay_id")] == [
        11,
        31,
        41,
        51,
        61,
        71,
    ]


@pytest.mark.parametrize(
    ("stay", "course"),
    [
        pytest.param(
            11,
            [NEGATIVE] * 3,
            id="other drugs and labels broken by a line feed are no outcome",
        ),
        pytest.param(
            31, [CENSORED, POSITIVE, POSITIVE], id="a death after leaving counts"
        ),
        pytest.param(
            41, [NEGATIVE, CENSORED, CENSORED], id="hour six is still observation"
        ),
        pytest.param(
            51, [POSITIVE] * 3, id="the last instant counts, despite earlier treatment"
        ),
        pytest.param(61, [CENSORED] * 3, id="treatment after leaving does not count"),
        pytest.param(71, [POSITIVE] * 3, id="treatment on leaving counts"),
    ],
)
def test_label_and_eligibility_at_each_horizon(labels, stay, course):
    assert [
        (labels[stay, h].deteriorated_composite, labels[stay, h].eligible)
        for h in (24, 36, 48)
    ] == course


def test_event_time_is_set_only_for_horizons_that_include_it(labels):
    assert [labels[51, horizon].vasopressor_time for horizon in (24, 36, 48)] == [
        at(30)
    ] * 3
    assert [labels[51, horizon].ventilation_time for horizon in (24, 36, 48)] == [
        None,
        None,
        at(54),
    ]


def test_custom_windows_shift_cohort_and_label_boundaries(spark, ward_folder):
    study = Study.at(
        spark,
        ward_folder,
        Windows(observation_hours=1, horizons=(5,), min_stay_hours=30),
    )
    assert collect_sorted(study.label_table, "stay_id", "vasopressor_time") == [
        (11, None),
        (41, at(6)),
        (51, at(2)),
    ]


@pytest.mark.parametrize(
    "settings", [{"observation_hours": 0}, {"horizons": ()}, {"horizons": (24, 24)}]
)
def test_invalid_windows_are_rejected(settings):
    with pytest.raises(ValueError):
        Windows(**settings)
