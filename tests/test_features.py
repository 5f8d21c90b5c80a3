"""Tests for the feature matrix, imputation and scaling."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.support import assert_same_rows, at, frame, collect_sorted, write_tables
from tests.ward import BIG_ID, DOPAMINE, LACTATE, PULSE, UNKNOWN_CODE, make_ward_tables
from wardcast.errors import SizeLimitExceededError
from wardcast.functions.numeric import double_to_sortable_long
from wardcast.models.store import load_fill_values, save_fill_values
from wardcast.operators import features, imputation
from wardcast.operators.features import (
    column_names,
    feature_of,
    pack_predictors,
    get_predictor_names,
    unpack_predictors,
)
from wardcast.operators.imputation import (
    InputSpec,
    approx_medians,
    fit_imputation,
    fit_scalings,
    build_model_inputs,
)
from wardcast.operators.readings import aggregate_reading_totals
from wardcast.operators.trends import compute_signal_trends
from wardcast.plans.study import Study


@pytest.fixture(scope="module")
def wide(ward):
    return {
        row.stay_id: row.asDict()
        for row in unpack_predictors(ward.matrix(ward.levels)).collect()
    }


def get_signal_stats(row, signal):
    return [
        row[f"{signal}_{statistic}"]
        for statistic in ("mean", "min", "max", "count", "last")
    ]


def test_stats_include_only_plausible_readings_in_inclusive_window(wide):
    assert get_signal_stats(wide[11], "heart_rate") == [140, 80, 250, 3, 90]
    assert get_signal_stats(wide[11], "sbp") == [120, 120, 120, 1, 120]
    assert wide[11]["shock_index"] == 0.75


def test_last_reading_breaks_timestamp_ties_by_largest_value(wide):
    assert get_signal_stats(wide[11], "lactate") == [3, 2, 4, 2, 4]


def test_duplicate_readings_are_counted_and_mean_is_exact(wide):
    assert get_signal_stats(wide[41], "heart_rate") == [100.1, 100.1, 100.1, 3, 100.1]


def test_daylight_saving_does_not_shift_window(wide):
    assert wide[BIG_ID]["heart_rate_last"] == 61


def test_unmeasured_signal_has_null_stats_including_count(wide):
    assert get_signal_stats(wide[31], "heart_rate") == [None] * 5
    assert wide[31]["shock_index"] is None


def test_gender_is_encoded_as_one_only_for_exact_m(wide):
    assert [stay_id for stay_id, row in wide.items() if row["gender"] == 1] == [11]
    assert (wide[BIG_ID]["gender"], wide[BIG_ID]["subject_id"]) == (0, None)


def test_levels_differing_in_case_or_whitespace_round_trip_through_storage(ward, store):
    matrix = ward.matrix(ward.levels)
    stored = store.write("matrix", unpack_predictors(matrix))
    assert {
        "first_careunit_BURNS",
        "first_careunit_Burns~2",
        "first_careunit_Burns ",
    } <= set(stored.columns)
    assert {
        dict(stored.dtypes)[column] for column in ("gender", "age", "n_diagnoses")
    } == {"bigint"}
    assert get_predictor_names(pack_predictors(stored)) == get_predictor_names(matrix)
    assert collect_sorted(pack_predictors(stored)) == collect_sorted(matrix)


def test_column_names_are_reversible():
    levels = ["a", "A", "a~2", "A~2", "b~", "ß", "SS"]
    names = column_names(levels)
    assert len({name.lower() for name in names}) == len(levels)
    assert [feature_of(name) for name in names] == levels


def test_too_many_levels_raise_instead_of_truncating(ward, monkeypatch):
    monkeypatch.setattr(features, "MAX_LEVELS", 3)
    with pytest.raises(SizeLimitExceededError):
        features.collect_category_levels(ward.demographics)


def test_features_ignore_later_readings_outcomes_and_row_order(spark, ward, tmp_path):
    tables = make_ward_tables()
    tables["chartevents"].append((31, PULSE, at(6.001), 180))
    tables["labevents"].append((99, 3, 310, LACTATE, at(7), 12))
    tables["inputevents"].append((11, DOPAMINE, at(8)))
    modified_study = Study.at(
        spark,
        write_tables(tmp_path, **{name: rows[::-1] for name, rows in tables.items()}),
    )
    assert_same_rows(
        unpack_predictors(modified_study.matrix()), unpack_predictors(ward.matrix())
    )


def test_multiple_item_codes_can_map_to_one_signal(spark, tmp_path):
    tables = make_ward_tables()
    tables["signal_specs"].append((UNKNOWN_CODE, "chartevents", "lactate", 0.1, 30, ""))
    matrix = unpack_predictors(
        Study.at(spark, write_tables(tmp_path, **tables)).matrix()
    )
    row = matrix.where("stay_id = 11").first()
    assert (row.lactate_count, row.lactate_min, row.sbp_last) == (3, 1, 120)


def test_stays_sharing_an_admission_get_separate_windows_across_midnight(
    spark, tmp_path
):
    stays = [(1, 1, 7, "A", at(18), at(70)), (2, 2, 7, "A", at(22), at(70))]
    lab_events = [
        (i, 1, 7, LACTATE, at(hour), 1.0) for i, hour in enumerate((19, 24, 27))
    ]
    study = Study.at(
        spark,
        write_tables(
            tmp_path,
            **{**make_ward_tables(), "icustays": stays, "labevents": lab_events},
        ),
    )
    assert collect_sorted(study.labs(), "stay_id", "offset_hours") == [
        (1, 1),
        (1, 6),
        (2, 2),
        (2, 5),
    ]


def test_saved_training_medians_impute_unseen_stays(spark, store):
    rows = [
        (i, x, None, None)
        for i, x in enumerate([1, 2, 10, 20, float("nan"), None, 1000])
    ]
    matrix = pack_predictors(
        frame(spark, "stay_id bigint, x double, never double, x_count double", rows)
    )
    save_fill_values(store, fit_imputation(matrix.where("stay_id < 5")))
    spec = load_fill_values(store)
    assert spec == InputSpec.of(
        {"never": 0, "never_missing": 0, "x": 6, "x_count": 0, "x_missing": 0}
    )
    assert collect_sorted(build_model_inputs(matrix.where("stay_id >= 5"), spec)) == [
        (5, [None, 1, None, None, 1], [0, 1, 6, 0, 1]),
        (6, [None, 1, 1000, None, 0], [0, 1, 1000, 0, 0]),
    ]


def test_pack_predictors_excludes_id_label_and_string_columns(spark):
    schema = "stay_id bigint, hadm_id bigint, died_in_icu bigint, note string, is_old boolean, x double"
    packed = pack_predictors(frame(spark, schema, [(1, 2, 1, "a", True, 0.5)]))
    assert (get_predictor_names(packed), packed.first().predictors) == (
        ["is_old", "x"],
        [1, 0.5],
    )


def test_scaling_uses_population_std_and_unit_scale_for_constants(spark):
    inputs = frame(
        spark,
        "fold bigint, input_values array<double>",
        [(0, [1, 0.1]), (0, [3, 0.1]), (1, [8, 0.1])],
    )
    fold_scaling, full_scaling, empty_scaling = fit_scalings(
        inputs, 2, ["fold = 0", "true", "false"]
    )
    assert np.array_equal(fold_scaling, [[2, 0.1], [1, 1]])
    assert (
        np.allclose(full_scaling, [[4, 0.1], [np.std([1, 3, 8]), 1]])
        and full_scaling.center[1] == 0.1
    )
    assert np.array_equal(empty_scaling, [[0, 0], [1, 1]])


def test_approx_medians_have_small_rank_error_and_include_empty_groups(spark):
    values = np.random.default_rng(1).lognormal(size=60_000)
    wide_df = frame(
        spark,
        "stay_id bigint, x double, same double",
        [(i, x, 7) for i, x in enumerate(values)],
    )
    matrix = pack_predictors(wide_df.repartition(5)).selectExpr("*", "24L AS horizon")
    result = {
        row[:2]: row[2:]
        for row in approx_medians(matrix, "horizon", [24, 36]).collect()
    }
    assert (
        result[24, "x"][0] == len(values)
        and abs(np.mean(values <= result[24, "x"][1]) - 0.5) < 0.01
    )
    assert (result[24, "same"], result[36, "x"]) == ((len(values), 7), (0, 0))


def test_double_to_sortable_long_strictly_orders_adjacent_doubles(spark):
    rng = np.random.default_rng(21)
    samples = np.concatenate(
        [
            2.0 ** np.arange(-1074, 1024),
            rng.integers(0x7FF << 52, size=2_000).view(float),
        ]
    )
    samples = np.concatenate(
        [samples, samples * (1 - 7e-10), [np.nextafter(np.finfo(float).max, 0)]]
    )
    magnitudes = np.concatenate(
        [np.nextafter(samples, 0), samples, np.nextafter(samples, np.inf)]
    )
    numbers = np.unique([magnitudes, -magnitudes])
    result = frame(spark, "number double", zip(numbers.tolist())).selectExpr(
        "number", double_to_sortable_long("number")
    )
    sort_keys = [sort_key for _, sort_key in collect_sorted(result)]
    assert len(sort_keys) == len(numbers) and sort_keys == sorted(set(sort_keys))


def test_latest_reading_orders_by_time_then_value_at_full_precision(spark):
    microsecond = timedelta(microseconds=1)
    next_double = np.nextafter(98.6, 100)
    groups = [
        [(at(1), 1e308), (at(1) + microsecond, -1e308)],
        [(at(1), 98.6), (at(1), next_double)],
        [(at(1), -2.0), (at(0), 5.0), (at(1), -1e-300)],
        [(datetime(1, 1, 2), 7.0), (datetime(9999, 12, 30), 0.0)],
    ]
    rows = [
        (i, *reading)
        for i, group in enumerate(groups)
        for reading in (*group, *group[::-1])
    ]
    totals = aggregate_reading_totals(
        frame(spark, "n bigint, charttime timestamp_ntz, valuenum double", rows), ["n"]
    )
    assert [tuple(latest) for _, latest in collect_sorted(totals, "n", "latest")] == [
        group[-1] for group in groups
    ]


def test_signal_trends_for_varying_and_duplicate_readings(ward):
    trends = compute_signal_trends(ward.timed_readings(), 6).where(
        "feature_name = 'heart_rate' AND stay_id IN (11, 41)"
    )
    # Stay 11 has heart rates 80, 250 and 90 at hours 0, 3 and 6; stay 41 has three duplicate readings.
    varying, duplicated = (row[2:] for row in collect_sorted(trends))
    assert varying == pytest.approx(
        (np.sqrt((60**2 + 110**2 + 50**2) / 2), 10 / 6, 3 / 6, 3 / 6)
    )
    assert duplicated == pytest.approx((0, None, 3 / 6, 1 / 6))


def test_out_of_fold_medians_and_scalings_exclude_held_out_fold(spark):
    rng = np.random.default_rng(22)
    folds = rng.choice(5, 9_000, p=[0.6, 0.2, 0.1, 0.099, 0.001])
    single_fold_values = np.where(folds == 1, rng.random(len(folds)), np.nan)
    tied_values = rng.integers(3, size=len(folds)) + folds
    values = np.column_stack(
        [
            rng.normal(folds, 1),
            single_fold_values,
            tied_values,
            np.full(len(folds), 0.1),
        ]
    )
    values[rng.random(values.shape) < 0.3] = np.nan
    rows = [(int(fold), *row) for fold, row in zip(folds, values.tolist())]
    matrix = pack_predictors(
        frame(spark, "stay_id bigint, a double, b double, c double, d double", rows)
    )

    specs = imputation.fit_out_of_fold_imputations(matrix, "stay_id", 6)
    fill_values = np.array([spec.fill_values for spec in specs])
    unimputed_df = build_model_inputs(matrix, specs[0]).selectExpr(
        "stay_id", "raw_values AS input_values"
    )
    for held_out_fold, scaling in enumerate(
        imputation.fit_out_of_fold_scalings(unimputed_df, "stay_id", fill_values)
    ):
        train = np.ma.masked_invalid(values[folds != held_out_fold])
        medians = np.ma.median(train, axis=0).filled(0)
        inputs = np.stack(
            [np.where(train.mask, medians, train), train.mask], axis=2
        ).reshape(len(train), -1)
        assert fill_values[held_out_fold, ::2].tolist() == medians.tolist()
        assert np.allclose(
            scaling,
            [
                inputs.mean(axis=0),
                np.where(np.ptp(inputs, axis=0), inputs.std(axis=0), 1),
            ],
        )
