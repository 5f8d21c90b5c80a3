"""End-to-end tests for the model training jobs, verified through their stored outputs."""

import csv
import math
import shutil
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    get_data_folder,
    pairwise_auc,
    collect_sorted,
    run_sql,
    write_tables,
)
from tests.ward import make_ward_tables
from wardcast.errors import MissingTableError, InsufficientDataError
from wardcast.models.boosting import Boosted
from wardcast.models.predictors import expit
from wardcast.operators.splits import assign_display_ids
from wardcast.plans.dashboard import PatientViews
from wardcast.queries import (
    explanations,
    explanations_sql,
    features_sql,
    labels_sql,
    streams,
    training,
    training_sql,
)


@pytest.fixture(scope="module")
def folder(hospital_folder):
    return hospital_folder


@pytest.fixture(scope="module")
def known(folder):
    return run_sql(labels_sql.PRIMARY_LABELS, folder).to_pandas().set_index("stay_id")


def read_csv_rows(folder):
    return [
        row
        for file in sorted(Path(folder).glob("*.csv"))
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_alert_explanations_from_export_match_source_risk_drivers(spark):
    folder = get_data_folder("sf0.001")
    alerted_sql = f"SELECT stay_id FROM ({explanations_sql.TREE_SCORES}) WHERE model_name = 'boosted' AND prediction = 1"
    expected_sql = f"SELECT * EXCLUDE (stay_id) FROM ({explanations_sql.RISK_DRIVERS}) WHERE stay_id IN ({alerted_sql})"
    assert_same_rows(
        explanations.alert_explanations(spark, folder).drop("display_id"),
        run_sql(expected_sql, folder),
    )


def test_dashboard_export_reconciles_with_scores_and_inputs(spark, ward_folder):
    expected_sql = f"""
        SELECT stay_id, probability, count(*) - count(raw_value) AS n_missing,
               max(raw_value) FILTER (feature = 'lactate_last') AS raw_lactate_last,
               max(input_value) FILTER (feature = 'lactate_last') AS imputed_lactate_last
        FROM ({explanations_sql.TREE_SCORES}) JOIN ({explanations_sql.MODEL_INPUTS}) USING (stay_id)
        WHERE model_name = 'boosted' GROUP BY stay_id, probability"""
    reconciled = explanations.dashboard_export(spark, ward_folder)
    assert_same_rows(reconciled.drop("display_id"), run_sql(expected_sql, ward_folder))


def test_logistic_fit_matches_gradient_descent_on_sql_inputs(spark, folder, known):
    scaled = run_sql(training_sql.STANDARDIZED_FEATURES, folder).to_pandas()
    scaled = scaled.pivot(index="stay_id", columns="feature", values="scaled_value")
    one_hot = run_sql(features_sql.ONE_HOT_INDICATORS, folder).to_pandas()
    one_hot = one_hot.pivot(index="stay_id", columns="feature", values="indicator")
    one_hot = (one_hot - one_hot.loc[known.index].mean()) / one_hot.loc[
        known.index
    ].std(ddof=0).replace(0, 1)
    design = scaled.join(one_hot).assign(intercept=1.0)
    x_train = design.loc[known.index].to_numpy()
    y_train = known.deteriorated_composite.to_numpy()
    sample_weight = 0.01 * len(y_train) / (2 * np.bincount(y_train))[y_train]
    coefficients = np.zeros(x_train.shape[1])
    for _ in range(3_000):
        gradient = sample_weight * (
            expit(x_train @ coefficients) - y_train
        ) @ x_train + np.append(coefficients[:-1], 0)
        coefficients -= 0.02 * gradient
    result = (
        training.logistic_fit(spark, folder)
        .toPandas()
        .set_index("stay_id")
        .loc[design.index]
    )
    assert np.allclose(
        result.probability, expit(design.to_numpy() @ coefficients), rtol=0, atol=1e-9
    )
    assert set(result.index[result.is_fit]) == set(known.index)


@pytest.mark.parametrize("query", [training.forest_fit, training.boosted_fit])
def test_full_size_tree_models_learn_synthetic_signal(spark, folder, query):
    test_pdf = query(spark, folder).where("split = 'test'").toPandas()
    assert test_pdf.probability.between(0, 1).all()
    assert pairwise_auc(test_pdf.probability, test_pdf.deteriorated_composite) > 0.8


@pytest.mark.parametrize("query", [training.forest_fit, training.boosted_fit])
def test_full_size_tree_models_meet_held_out_auc_threshold_on_large_dataset(
    spark, query
):
    test_pdf = query(spark, get_data_folder("sf0.1")).where("split = 'test'").toPandas()
    assert pairwise_auc(test_pdf.probability, test_pdf.deteriorated_composite) > 0.75


def test_approx_imputation_medians_are_computed_per_horizon(spark, folder):
    from_clause = f"FROM ({features_sql.FEATURE_MATRIX}) JOIN ({labels_sql.ELIGIBLE_LABELS}) USING (stay_id)"
    groups = run_sql(
        f"SELECT horizon_hours, feature, feature_value {from_clause}", folder
    ).to_pandas()
    groups = (
        groups[~groups.feature.str.endswith("_count")]
        .groupby(["horizon_hours", "feature"])
        .feature_value
    )
    result = training.approx_imputation_medians(spark, folder).collect()
    assert len(result) == groups.ngroups
    for horizon, feature, n_present, estimate in result:
        values = groups.get_group((horizon, feature)).dropna()
        assert n_present == len(values)
        assert (
            min((values <= estimate + 1e-9).mean(), (values >= estimate - 1e-9).mean())
            >= 0.49
        )


def test_mortality_model_is_stratified_and_tuned_on_mortality_label(
    spark, folder, known
):
    result = training.mortality_fit(spark, folder).toPandas()
    test_pdf = result[result.split == "test"]
    assert result.died_in_icu.tolist() == known.death_event[result.stay_id].tolist()
    assert test_pdf.died_in_icu.sum() == math.floor(
        len(test_pdf) * result.died_in_icu.mean() + 0.5
    )
    assert (
        result.chosen_c.nunique() == 1
        and pairwise_auc(result.probability, result.died_in_icu) > 0.75
    )


def test_each_fold_calibrator_is_fitted_on_its_held_out_stays(spark, folder):
    result = training.cross_fitted_calibration(spark, folder).toPandas()
    assert set(
        result.groupby("stay_id").stay_role.agg(lambda roles: " ".join(sorted(roles)))
    ) == {
        "fit fit held_out",
        "test test test",
    }
    for _, fold in result.groupby("fold"):
        held_out = fold[fold.stay_role == "held_out"]
        assert held_out.fold_probability.mean() == pytest.approx(
            held_out.deteriorated_composite.mean()
        )
        assert fold.sort_values("score").fold_probability.is_monotonic_increasing
    assert np.allclose(
        result.calibrated_probability,
        result.groupby("stay_id").fold_probability.transform("mean"),
    )


def test_fitted_model_attributions_are_additive(spark, folder, known):
    result = training.fitted_model_attributions(
        spark, folder, Boosted(n_trees=30)
    ).toPandas()
    per_stay = result.groupby("stay_id").agg(
        total=("attribution", "sum"), log_odds=("log_odds", "first")
    )
    assert len(per_stay) == len(known) and result.base_value.nunique() == 1
    assert np.allclose(
        per_stay.total + result.base_value[0], per_stay.log_odds, rtol=0, atol=1e-9
    )
    assert (result[result.feature == "n_diagnoses"].attribution == 0).all()


@pytest.fixture(scope="module")
def uneventful(tmp_path_factory):
    """Write the ward tables with no outcome events or stored trees and return their folder."""
    tables = {
        **make_ward_tables(),
        "inputevents": [],
        "procedureevents": [],
        "model_trees": [],
    }
    tables["admissions"] = [admission[:4] for admission in tables["admissions"]]
    return write_tables(tmp_path_factory.mktemp("uneventful"), **tables)


@pytest.mark.parametrize(
    ("query", "column", "n_rows"),
    [
        (training.boosted_fit, "prediction", 3),
        (training.mortality_fit, "chosen_c", 3),
        (training.cross_fitted_calibration, "calibrated_probability", 9),
        (training.horizon_sensitivity, "accuracy", 3),
        (training.model_selection_job, "family", 0),
        (training.full_run, "family", 0),
    ],
)
def test_training_is_skipped_without_positive_labels(
    spark, uneventful, query, column, n_rows
):
    assert collect_sorted(query(spark, uneventful), column) == [(None,)] * n_rows


@pytest.mark.parametrize(
    "query",
    [
        explanations.case_explanations,
        explanations.dashboard_export,
        streams.stream_risk_scores,
    ],
)
def test_jobs_fail_without_stored_model(spark, uneventful, query):
    with pytest.raises(MissingTableError, match="boosted"):
        query(spark, uneventful)


def test_case_explanations_raise_when_no_cases_exist(spark, tmp_path):
    with pytest.raises(InsufficientDataError):
        explanations.case_explanations(
            spark, write_tables(tmp_path, **{**make_ward_tables(), "d_items": []})
        )
