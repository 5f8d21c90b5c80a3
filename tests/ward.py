"""Test data: a small ward dataset covering edge cases, and a larger hospital dataset for model training.

All patients, readings and models are synthetic.
"""

from datetime import datetime, timedelta

import numpy as np

from tests.support import at

NAN, INF = float("nan"), float("inf")
PULSE = 1
PRESSURE = 2
LACTATE = 3
UNKNOWN_CODE = 99
(
    SALINE,
    DOPAMINE,
    NOREPINEPHRINE,
    INVASIVE,
    NON_INVASIVE,
    BROKEN_LINE,
    RETURN_ONLY,
    UNLABELLED,
) = range(10, 18)

# Daylight saving time starts in New York (2:00 to 3:00) one hour into this stay.
DST_START = datetime(2024, 3, 10, 1)
BIG_ID = 2**62 + 1


def split(feature, threshold, left, right, cover):
    return {
        "feature": feature,
        "threshold": threshold,
        "left_child": left,
        "right_child": right,
        "cover": cover,
    }


def make_leaf(value, cover):
    return {"leaf_value": value, "cover": cover}


def _stays():
    return [
        (11, 1, 110, "Burns", at(0), at(60)),
        (12, 1, 120, "Burns", at(100), at(200)),
        (21, 2, 210, "Burns", at(0), at(12) - timedelta(seconds=1)),
        (22, 2, 220, "Burns", at(50), at(150)),
        (31, 3, 310, "BURNS", at(0), at(12)),
        (41, 4, 410, "Burns ", at(0), at(30)),
        (51, 5, 510, "St. Mary's `2`/${x}\\é", at(0), at(60)),
        (52, 5, 510, "Twin", at(0), at(60)),
        (61, 6, 610, None, at(0), at(20)),
        (71, 7, 710, "", at(0), at(20)),
        (81, 8, 810, "Burns", None, at(20)),
        (82, 8, 820, "Burns", at(0), at(90)),
        (91, 9, 910, "Burns", at(20), at(0)),
        (BIG_ID, 10, 1000, "Orphan", DST_START, DST_START + timedelta(hours=12)),
    ]


def _chartevents():
    pulses = [
        (-0.5, 70),
        (0, 80),
        (3, 250),
        (4, 251),
        (5, None),
        (5, NAN),
        (5, INF),
        (6, 90),
        (6.5, 100),
    ]
    return [
        *((11, PULSE, at(hour), value) for hour, value in pulses),
        (11, PRESSURE, at(2), 120),
        (11, PRESSURE, at(5), 39),
        (11, LACTATE, at(1), 9),
        (11, UNKNOWN_CODE, at(1), 1),
        (12, PULSE, at(101), 60),
        *[(41, PULSE, at(1), 100.1)] * 3,
        (41, PULSE, at(6) + timedelta(microseconds=1), 60),
        (404, PULSE, at(1), 60),
        (BIG_ID, PULSE, DST_START + timedelta(hours=6), 61),
        (BIG_ID, PULSE, DST_START + timedelta(hours=7), 62),
    ]


def _scores():
    probabilities = [0.9, 0.8, 0.8, 0.5, 0.4, 0.3, 0.3, 0.1]
    outcomes = [1, 1, 0, 1, 0, 1, 0, 0]
    stay_ids = [11, 31, 41, 51, 61, 71, 12, 404]
    return [
        *(
            (stay_id, "oak", 24, *rest)
            for stay_id, *rest in zip(
                stay_ids, probabilities, outcomes, [at(-24), at(24)] * 4
            )
        ),
        *(
            (500 + n, "oak", 24, invalid_score, 1, at(0))
            for n, invalid_score in enumerate([None, NAN, -1, 1.5, INF])
        ),
        (BIG_ID, "oak", 24, 0.0625, None, at(23.99)),
        *((stay_id, "Oak", 24, 0.5, 0, at(1)) for stay_id in stay_ids),
        (11, "elm", 36, NAN, 1, at(1)),
        (11, "ash", 48, 1.0, None, at(1)),
    ]


def _trees():
    repeated_feature_tree = [
        split("heart_rate_last", 90, 1, 4, 10),
        split("heart_rate_last", 70, 2, 3, 6),
        make_leaf(-1, 2),
        make_leaf(0.5, 4),
        split("lactate_last_missing", 0.5, 5, 6, 4),
        make_leaf(2, 1),
        make_leaf(0.25, 3),
    ]
    unit_tree = [
        split("first_careunit_BURNS", 0.5, 2, 1, 5),
        make_leaf(-2, 1),
        make_leaf(0.125, 4),
    ]
    age_tree = [split("age", 60, 1, 2, 4), make_leaf(0.25, 3), make_leaf(0.75, 1)]
    constant_tree = [make_leaf(0.1, 9)]
    return [
        (1, "boosted", repeated_feature_tree),
        (2, "boosted", unit_tree),
        (3, "boosted", constant_tree),
        (4, "forest", age_tree),
    ]


def make_ward_tables() -> dict[str, list]:
    """Return the rows of all twelve source tables, keyed by table name."""
    return {
        "patients": list(
            zip(
                range(1, 8),
                ["M", "F", "m", "M ", None, "F", "U"],
                [70, 50, None, 40, 30, 60, 20],
            )
        ),
        "admissions": [
            *(
                (hadm, hadm // 100, "PLANNED", at(-1))
                for hadm in (110, 120, 210, 410, 510, 1000)
            ),
            (310, 3, "Planned", at(-1), at(40), at(40)),
            (610, 6, None, at(-1), at(6), at(6)),
            (710, 99, "URGENT", at(-1)),
        ],
        "icustays": _stays(),
        "chartevents": _chartevents(),
        "labevents": [
            (1, 1, 110, LACTATE, at(1), 4.0),
            (2, 1, 110, LACTATE, at(1), 2.0),
            (3, 1, 110, LACTATE, at(-1), 8.0),
            (4, 1, None, LACTATE, at(1), 8.0),
            (5, 1, 110, LACTATE, None, 8.0),
            (6, 1, 110, PULSE, at(1), 80.0),
            (7, 5, 510, LACTATE, at(2), 2.675),
        ],
        "inputevents": [
            (11, SALINE, at(10)),
            (11, UNLABELLED, at(10)),
            (11, UNKNOWN_CODE, at(10)),
            (None, DOPAMINE, at(10)),
            (41, DOPAMINE, at(6)),
            (51, NOREPINEPHRINE, at(2)),
            *[(51, NOREPINEPHRINE, at(30))] * 2,
        ],
        "procedureevents": [
            (11, BROKEN_LINE, at(10)),
            (11, DOPAMINE, at(10)),
            (51, RETURN_ONLY, at(54)),
            (61, INVASIVE, at(25)),
            (71, NON_INVASIVE, at(20)),
        ],
        "d_items": [
            (SALINE, "Saline"),
            (DOPAMINE, " DOPamine"),
            (NOREPINEPHRINE, "Norepinephrine"),
            (INVASIVE, "Invasive Ventilation"),
            (NON_INVASIVE, "Non-invasive Ventilation"),
            (BROKEN_LINE, "Invasive\nVentilation"),
            (RETURN_ONLY, "Ventilation,\rinvasive"),
            (UNLABELLED, None),
        ],
        "signal_specs": [
            (PULSE, "chartevents", "heart_rate", 20, 250, "bpm"),
            (PRESSURE, "chartevents", "sbp", 40, 260, ""),
            (LACTATE, "labevents", "lactate", 0.1, 30, "10³/µL"),
        ],
        "risk_scores": _scores(),
        "model_features": [
            ("heart_rate_last", 80, 85, 10, 0.5),
            ("heart_rate_count", 0, 2, 1, 0.1),
            ("lactate_last", 1.5, 2, 0.5, 0.25),
            ("lactate_last_missing", 0, 0.5, 0.5, -0.5),
            ("lactate_last_missing_missing", 1, 0, 1, 1),
            ("age", 65, 60, 15, 0),
            ("weight", 75, 70, 10, 1),
            ("weight_missing", 0, 0, 1, 0.1),
            ("first_careunit_BURNS", 0, 0.1, 0.3, 0.2),
            ("first_careunit_Écart Süd ", 0, 0, 1, 0.3),
            ("first_careunit_BURNS_missing", 0, 0, 1, 0),
        ],
        "model_trees": _trees(),
    }


def make_hospital_tables(n_stays: int = 800) -> dict[str, list]:
    """Return the ward tables plus generated stays whose pulse and lactate predict their outcome.

    Some stays lack a patient row or readings, and some readings are duplicated or NaN. One stay is a hot key
    with a third of the chart events.
    """
    rng = np.random.default_rng(10)
    tables = make_ward_tables()
    for stay_id in range(2_000, 2_000 + n_stays):
        severity = rng.normal()
        latent_risk = 2.5 * severity + rng.logistic()
        tables["icustays"].append(
            (
                stay_id,
                stay_id,
                stay_id,
                "Burns",
                at(0),
                at(int(rng.choice([20, 35, 60, 90]))),
            )
        )
        tables["admissions"].append(
            (
                stay_id,
                stay_id,
                "URGENT",
                at(0),
                None,
                at(25) if latent_risk > 3 else None,
            )
        )
        tables["patients"] += [(stay_id, "MF"[stay_id % 2], 20 + stay_id % 70)] * (
            stay_id % 50 > 0
        )
        tables["inputevents"] += [(stay_id, DOPAMINE, at(rng.uniform(7, 36)))] * bool(
            latent_risk > 1
        )
        for hour in range(3 if stay_id % 9 else 0):
            pulse = (
                NAN
                if rng.random() < 0.05
                else round(95 + 15 * severity + 4 * rng.normal())
            )
            tables["chartevents"] += [(stay_id, PULSE, at(hour), pulse)] * (
                1 + (stay_id % 20 == 0)
            )
            tables["chartevents"].append(
                (stay_id, PRESSURE, at(hour), round(rng.normal(120, 15)))
            )
        if rng.random() < 0.7:
            tables["labevents"].append(
                (
                    stay_id,
                    stay_id,
                    stay_id,
                    LACTATE,
                    at(1),
                    round(2 * np.exp(severity / 2), 1),
                )
            )
    n_hot_key_rows = len(tables["chartevents"]) // 2
    tables["chartevents"] += [
        (2_001, PULSE, at(n % 10), 80 + n % 3) for n in range(n_hot_key_rows)
    ]
    return tables
