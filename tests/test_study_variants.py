"""Tests for custom study settings, risk replay, unit holdout, model packages, ablation and the dashboard overview."""

import csv
import math
import shutil
from datetime import timedelta
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    at,
    count_jobs,
    get_data_folder,
    pairwise_auc,
    collect_sorted,
    write_tables,
)
from tests.ward import (
    DOPAMINE,
    NOREPINEPHRINE,
    PULSE,
    make_hospital_tables,
    make_ward_tables,
)
from wardcast.errors import MissingTableError, WindowMismatchError
from wardcast.models.boosting import Boosted
from wardcast.models.learning import Examples, fit_model
from wardcast.models.logistic import LogisticParams
from wardcast.models.predictors import expit
from wardcast.models.scoring import score
from wardcast.operators.imputation import InputSpec
from wardcast.plans import deployment
from wardcast.plans.ablation import (
    build_clinical_feature_groups,
    run_ablation,
    temporal_split,
)
from wardcast.plans.dashboard import build_overview
from wardcast.plans.study import Study
from wardcast.plans.transport import run_unit_holdout
from wardcast.queries import explanations, training
from wardcast.settings import Design, Windows

ONE_MONTH = timedelta(days=31)


def test_overview_ranks_counts_and_selects_stays(spark, ward_folder):
    overview = (
        explanations.export_monitor(spark, ward_folder).orderBy("risk_rank").collect()
    )
    # The fixture trees sum to 0.725 for a pulse from 71 to 90, a range that also includes the imputed value.
    log_odds = [0.725] * 4 + [0.475, -0.775, -1.4]
    assert [row.probability for row in overview] == pytest.approx(
        expit(np.array(log_odds))
    )
    assert [
        (row.risk_rank, row.risk_category, row.risk_text) for row in overview[3:]
    ] == [
        (4, "High", "67.4%"),
        (5, "High", "61.7%"),
        (6, "Moderate", "31.5%"),
        (7, "Low", "19.8%"),
    ]
    assert [row.display_id for row in overview[:4]] == sorted(
        row.display_id for row in overview[:4]
    )
    assert [row.is_selected for row in overview] == [True] + [False] * 6
    assert {tuple(row[-5:]) for row in overview} == {(7, 5, 1, 1, True)}


def test_replay_excludes_readings_until_their_store_time(spark, tmp_path):
    pulses = [
        (0, 60, at(1)),
        (1.5, 120, at(4) + timedelta(microseconds=1)),
        (2, 999, None),
        (6, 80, at(900)),
    ]
    readings = [
        (11, PULSE, at(hour), value, None, store_time)
        for hour, value, store_time in pulses
    ]
    readings += [(41, PULSE, at(2.5), 60, None, at(0)), (41, PULSE, at(5), 80)]
    folder = write_tables(
        tmp_path, **{**make_ward_tables(), "chartevents": readings, "labevents": []}
    )
    replay = (
        explanations.hourly_risk_replay(spark, folder)
        .toPandas()
        .set_index(["stay_id", "as_of_hour"])
        .sort_index()
    )
    assert len(replay) == 7 * 6 and (replay.loc[51, ["n_known", "n_pending"]] == 0).all(
        axis=None
    )
    assert replay.loc[11].n_known.tolist() == [1, 1, 1, 1, 2, 2]
    assert replay.loc[11].n_pending.tolist() == [0, 1, 1, 1, 0, 1]
    assert np.allclose(
        replay.loc[11].probability, expit(np.array([-0.775] * 4 + [0.475] * 2))
    )
    assert replay.loc[41].risk_category.tolist() == [
        "High",
        "High",
        "Moderate",
        "Moderate",
        "High",
        "High",
    ]


def test_configured_study_applies_settings_and_explains_in_original_units(
    spark, tmp_path, store, monkeypatch
):
    tables = make_hospital_tables()
    tables["inputevents"] = [
        (n, NOREPINEPHRINE if n % 4 else DOPAMINE, t)
        for n, _, t in tables["inputevents"][8:]
    ]
    monkeypatch.setattr(training, "new_store", lambda *_: store)
    design = Design(Fraction(1, 4), calibration_folds=4, explanation_sample=50, seed=7)
    result = training.configured_study(
        spark, write_tables(tmp_path / "in", **tables), design=design
    ).toPandas()

    test = result[result.split == "test"]
    died_ids = {row[0] for row in tables["admissions"] if row[5:6] == (at(25),)}
    assert all(
        stay_id % 4 or stay_id in died_ids
        for stay_id in result.stay_id[result.deteriorated_composite == 1]
    )
    assert 71 not in set(result.stay_id) and len(test) == math.ceil(len(result) / 4)
    assert result.is_explained.sum() == test.is_explained.sum() == 50
    assert sorted(result.calibration_fold.dropna().unique()) == [0, 1, 2, 3]
    assert result.calibrated_probability.notna().equals(result.split == "test")
    assert pairwise_auc(test.calibrated_probability, test.deteriorated_composite) > 0.75
    pressures = (
        store.below("model_selection")
        .read("dependence")
        .where("feature = 'sbp_min'")
        .toPandas()
    )
    assert (
        len(pressures) == 50
        and pressures.input_value.min() > 50
        and pressures.scaled_value.abs().max() < 6
    )


def test_held_out_unit_labels_do_not_leak_into_its_scores(spark, tmp_path, store):
    def run_holdout(name, keep_events):
        tables = make_hospital_tables(300)
        units = ["North", "north ", None]
        tables["icustays"] = [
            (*row[:3], units[row[0] % 3], *row[4:]) for row in tables["icustays"][14:]
        ]
        tables["inputevents"] = [
            row for row in tables["inputevents"][8:] if keep_events(row[0])
        ]
        study = Study.at(spark, write_tables(tmp_path / name, **tables))
        return run_unit_holdout(study, store).toPandas().set_index("stay_id")

    no_north_events = run_holdout("calm", lambda stay_id: stay_id % 3)
    result = run_holdout("usual", lambda stay_id: True)
    north = no_north_events[no_north_events.care_unit == "North"]
    assert np.allclose(
        north.probability, result.probability[north.index], rtol=0, atol=1e-9
    )
    assert (
        result.train_n + result.groupby("care_unit").train_n.transform("size")
        == len(result)
    ).all()
    (report,) = Path(store.below("unit_holdout").current("metrics.csv")).glob("*.csv")
    aucs = {
        row["care_unit"]: float(row["roc_auc"])
        for row in csv.DictReader(report.read_text().splitlines())
    }
    by_unit = result.groupby("care_unit")
    expected = {
        unit: pairwise_auc(rows.probability, rows.deteriorated_composite)
        for unit, rows in by_unit
    }
    assert (
        aucs == pytest.approx(expected)
        and set(expected) == {"North", "north ", "(unknown)"}
        and min(expected.values()) > 0.75
    )


def make_study_with_units(spark, folder, n_units):
    tables = make_hospital_tables(300)
    tables["icustays"] = [
        (*row[:3], f"Unit {row[0] % n_units}", *row[4:]) for row in tables["icustays"]
    ]
    return Study.at(spark, write_tables(folder, **tables))


def test_batched_unit_holdout_matches_standalone_fit(spark, tmp_path, store):
    study = make_study_with_units(spark, tmp_path / "in", 4)
    result = run_unit_holdout(study, store)
    split_expr = "IF(care_unit = 'Unit 2', 'test', 'train') AS split"
    splits_df = result.selectExpr(
        "stay_id", "deteriorated_composite AS label", split_expr
    )
    examples = Examples.of(
        study.matrix({"admission_type": study.levels["admission_type"]}).join(
            splits_df, "stay_id"
        )
    )
    expected = score(
        examples.test, fit_model(examples, LogisticParams()).predictor
    ).select("stay_id", "probability")
    assert_same_rows(
        result.where("care_unit = 'Unit 2'").select("stay_id", "probability"), expected
    )


def test_spark_job_count_does_not_grow_with_unit_count(spark, tmp_path, store):
    def count_holdout_jobs(n_units):
        study = make_study_with_units(spark, tmp_path / str(n_units), n_units)
        return count_jobs(
            spark,
            lambda: run_unit_holdout(study, store, LogisticParams(max_iterations=3)),
        )

    # Adaptive query execution may plan a few joins differently, depending on which side finishes first.
    assert count_holdout_jobs(40) <= count_holdout_jobs(2) + 5


@pytest.fixture(scope="module")
def two_months():
    """Hospital tables with every fourth generated stay shifted one month later and moved to a new care unit."""
    tables = make_hospital_tables(600)

    def shift_row(row):
        shifted = (
            (
                value + ONE_MONTH
                if hasattr(value, "year")
                else "New" if value == "Burns" else value
            )
            for value in row
        )
        return (
            tuple(shifted)
            if row[0] and 2_000 <= row[0] < 3_000 and row[0] % 4 == 0
            else row
        )

    return tables | {
        name: list(map(shift_row, tables[name]))
        for name in tables
        if name.endswith(("events", "stays"))
    }


def test_new_stays_are_scored_using_only_the_saved_package(
    spark, two_months, tmp_path, store
):
    study = Study.at(spark, write_tables(tmp_path / "all", **two_months))
    with pytest.raises(MissingTableError):
        deployment.score_new_stays(study, store, at(400))
    package = deployment.build_model_package(
        study, at(400), Boosted(n_trees=8, max_depth=2)
    )
    package.save(store)
    assert "New" not in package.model.inputs.levels()["first_careunit"]

    unlabelled = write_tables(
        tmp_path / "new", **{**two_months, "inputevents": [], "procedureevents": []}
    )
    result = deployment.score_new_stays(Study.at(spark, unlabelled), store, at(400))
    labelled = result.join(study.eligible, "stay_id").toPandas()
    assert (
        result.count() == 151
        and pairwise_auc(
            labelled.calibrated_probability, labelled.deteriorated_composite
        )
        > 0.75
    )
    assert labelled.top_feature.str.match("heart_rate|lactate|shock").mean() > 0.9
    with pytest.raises(WindowMismatchError):
        deployment.score_new_stays(
            Study.at(spark, unlabelled, Windows(observation_hours=3)), store, at(400)
        )


def test_new_stays_have_null_scores_without_training_data(spark, ward_folder):
    result = training.new_stay_scoring(spark, ward_folder).where("stay_id IN (11, 31)")
    assert collect_sorted(result) == [
        (11, 0, None, None, None, None),
        (31, 17, None, None, None, None),
    ]


def test_new_stay_scores_have_high_auc_and_are_calibrated_on_large_dataset(spark):
    folder = get_data_folder("sf0.1")
    labelled = (
        training.new_stay_scoring(spark, folder)
        .join(Study.at(spark, folder).eligible, "stay_id")
        .toPandas()
    )
    outcome = labelled.deteriorated_composite
    assert (
        min(
            pairwise_auc(labelled[column], outcome)
            for column in ("probability", "calibrated_probability")
        )
        > 0.75
    )
    assert labelled.calibrated_probability.mean() == pytest.approx(
        outcome.mean(), abs=0.05
    )


def test_clinical_groups_include_features_and_their_missing_indicators(ward):
    features = """age age_missing first_careunit_A heart_rate_count heart_rate_last heart_rate_last_missing lactate_count
        lactate_min shock_index shock_index_missing""".split()
    assert {
        group: list(filter(predicate, features))
        for group, predicate in build_clinical_feature_groups(ward.signals).items()
    } == {
        "monitoring": [features[n] for n in (1, 3, 5, 6, 9)],
        "care_unit": ["first_careunit_A"],
        "vitals": [*features[3:6], *features[8:]],
        "labs": ["lactate_count", "lactate_min"],
    }


def test_ablation_matches_model_fitted_without_the_dropped_group(
    spark, two_months, tmp_path, store
):
    study = Study.at(spark, write_tables(tmp_path / "in", **two_months))
    result = run_ablation(study, store, at(400))
    examples = temporal_split(study, at(400))
    n_test = study.eligible.where(
        "stay_id BETWEEN 2000 AND 2999 AND stay_id % 4 = 0"
    ).count()
    groups = ("care_unit", "labs", "monitoring", "none", "vitals")
    n_train = study.eligible.count() - n_test
    assert collect_sorted(result.groupBy("dropped_group", "train_n").count()) == [
        (name, n_train, n_test) for name in groups
    ]

    non_lab_indices = {
        name: n
        for n, name in enumerate(examples.inputs.features)
        if not name.startswith("lactate")
    }
    projection = f"array({', '.join(f'input_values[{n}]' for n in non_lab_indices.values())}) AS input_values"
    rows = examples.rows.selectExpr("stay_id", "label", "split", projection)
    spec = InputSpec.of(dict.fromkeys(non_lab_indices, 0))
    ablated = Examples(rows, spec, {}, examples.counts)
    expected = score(
        ablated.test, fit_model(ablated, LogisticParams()).predictor
    ).select("stay_id", "probability")
    assert_same_rows(
        result.where("dropped_group = 'labs'").select("stay_id", "probability"),
        expected,
    )

    (report,) = Path(store.below("ablation").current("metrics.csv")).glob("*.csv")
    reader = csv.DictReader(report.read_text().splitlines())
    auc_deltas = {
        row["dropped_group"]: float(row["roc_auc_difference"]) for row in reader
    }
    by_group = result.toPandas().groupby("dropped_group")
    aucs = {
        group: pairwise_auc(pdf.probability, pdf.deteriorated_composite)
        for group, pdf in by_group
    }
    assert auc_deltas == pytest.approx(
        {group: aucs[group] - aucs["none"] for group in groups}
    )
    assert auc_deltas["vitals"] < 0


def test_ablation_has_null_scores_without_training_data(spark, ward_folder):
    result = training.feature_group_ablation(
        spark, ward_folder, {"age": lambda name: name == "age"}
    )
    expected = [("age", 0, None)] * 4 + [("none", 0, None)] * 4
    assert collect_sorted(result, "dropped_group", "train_n", "probability") == expected
