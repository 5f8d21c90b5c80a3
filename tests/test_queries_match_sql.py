"""Compare each query that has a SQL equivalent against its reference SQL, on generated and hand-written tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, get_data_folder, run_sql
from wardcast.queries import (
    audits,
    audits_sql,
    explanations,
    explanations_sql,
    features,
    features_sql,
    labels,
    labels_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)

REFERENCE_SQL = {
    features.first_stay_cohort: features_sql.FIRST_STAY_COHORT,
    features.cohort_attrition: features_sql.COHORT_ATTRITION,
    features.cohort_demographics: features_sql.COHORT_DEMOGRAPHICS,
    features.window_vitals: features_sql.WINDOW_VITALS,
    features.window_labs: features_sql.WINDOW_LABS,
    features.implausible_counts: features_sql.IMPLAUSIBLE_COUNTS,
    features.signal_stats: features_sql.SIGNAL_STATS,
    features.signal_trends: features_sql.SIGNAL_TRENDS,
    features.one_hot_indicators: features_sql.ONE_HOT_INDICATORS,
    features.extraction_job: features_sql.EXTRACT_PROFILES,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    labels.outcome_events: labels_sql.OUTCOME_EVENTS,
    labels.horizon_labels: labels_sql.HORIZON_LABELS,
    labels.label_summary: labels_sql.LABEL_SUMMARY,
    labels.eligibility_patterns: labels_sql.ELIGIBILITY_PATTERNS,
    labels.monitoring_intensity: labels_sql.MONITORING_INTENSITY,
    labels.split_summary: labels_sql.SPLIT_SUMMARY,
    labels.class_weights: labels_sql.CLASS_WEIGHTS,
    audits.leakage_audit: audits_sql.LEAKAGE_AUDIT,
    audits.audit_reading_window: audits_sql.READING_WINDOW_AUDIT,
    audits.reading_violation_sample: audits_sql.READING_VIOLATION_SAMPLE,
    audits.audit_unique_keys: audits_sql.UNIQUE_KEY_AUDIT,
    scores.risk_monitor: scores_sql.RISK_MONITOR,
    scores.risk_band_counts: scores_sql.RISK_BAND_COUNTS,
    scores.representative_cases: scores_sql.REPRESENTATIVE_CASES,
    scores.threshold_metrics: scores_sql.THRESHOLD_METRICS,
    scores.threshold_sweep: scores_sql.THRESHOLD_SWEEP,
    scores.exact_roc_auc: scores_sql.EXACT_ROC_AUC,
    scores.average_precision: scores_sql.AVERAGE_PRECISION,
    scores.roc_points: scores_sql.ROC_POINTS,
    scores.reliability_bins: scores_sql.RELIABILITY_BINS,
    scores.model_comparison: scores_sql.MODEL_COMPARISON,
    scores.paired_auc_test: scores_sql.PAIRED_AUC_TEST,
    scores.metrics_by_care_unit: scores_sql.METRICS_BY_CARE_UNIT,
    scores.isotonic_calibration: scores_sql.ISOTONIC_CALIBRATION,
    scores.calibration_before_after: scores_sql.CALIBRATION_BEFORE_AFTER,
    explanations.model_inputs: explanations_sql.MODEL_INPUTS,
    explanations.linear_scores: explanations_sql.LINEAR_SCORES,
    explanations.tree_scores: explanations_sql.TREE_SCORES,
    explanations.stored_model_backtest: explanations_sql.STORED_MODEL_BACKTEST,
    explanations.warning_lead_times: explanations_sql.WARNING_LEAD_TIMES,
    explanations.deterioration_curves: explanations_sql.DETERIORATION_CURVES,
    explanations.input_drift: explanations_sql.INPUT_DRIFT,
    explanations.top_risk_lookup: explanations_sql.TOP_RISK_LOOKUP,
    explanations.linear_attributions: explanations_sql.LINEAR_ATTRIBUTIONS,
    explanations.tree_attributions: explanations_sql.TREE_ATTRIBUTIONS,
    explanations.global_importance: explanations_sql.GLOBAL_IMPORTANCE,
    explanations.monitoring_importance: explanations_sql.MONITORING_IMPORTANCE,
    explanations.attribution_summary: explanations_sql.ATTRIBUTION_SUMMARY,
    explanations.dependence_table: explanations_sql.DEPENDENCE_TABLE,
    explanations.feature_dictionary: explanations_sql.FEATURE_DICTIONARY,
    explanations.feature_display: explanations_sql.FEATURE_DISPLAY,
    explanations.local_contributions: explanations_sql.LOCAL_CONTRIBUTIONS,
    explanations.risk_drivers: explanations_sql.RISK_DRIVERS,
    explanations.waterfall_table: explanations_sql.WATERFALL_TABLE,
    explanations.patient_waterfalls: explanations_sql.PATIENT_WATERFALLS,
    explanations.case_explanations: explanations_sql.CASE_EXPLANATIONS,
    streams.stream_reading_triage: streams_sql.TRIAGE_COUNTS,
    streams.stream_signal_stats: features_sql.SIGNAL_STATS,
    streams.stream_horizon_labels: streams_sql.CURRENT_LABELS,
    streams.stream_risk_scores: streams_sql.CURRENT_RISK_LIST,
    streams.stream_alert_counts: streams_sql.DAILY_ALERT_COUNTS,
    training.training_set: training_sql.TRAINING_SET,
    training.imputation_fill_values: training_sql.IMPUTATION_FILL_VALUES,
    training.imputed_matrix: training_sql.IMPUTED_MATRIX,
    training.standardized_features: training_sql.STANDARDIZED_FEATURES,
}


def name_of(query):
    return query.__name__


@pytest.fixture(scope="module")
def folders(ward_folder):
    return {"generated": get_data_folder("sf0.001"), "hand_made": ward_folder}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Return a future per selected test case. Cases run concurrently because Spark is mostly idle on small tables."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(query, tables):
        return query(spark, folders[tables]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            (case["query"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("tables", ["generated", "hand_made"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_reference_sql(results, folders, query, tables):
    assert_same_rows(
        results[query, tables].result(), run_sql(REFERENCE_SQL[query], folders[tables])
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "query",
    [
        features.signal_stats,
        labels.class_weights,
        audits.audit_reading_window,
        streams.stream_signal_stats,
    ],
    ids=name_of,
)
def test_salting_skewed_stay_or_class_preserves_results(spark, hospital_folder, query):
    assert_same_rows(
        query(spark, hospital_folder), run_sql(REFERENCE_SQL[query], hospital_folder)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salting_heavily_tied_scores_preserves_results(spark):
    folder = get_data_folder("sf0.01")
    assert_same_rows(
        scores.isotonic_calibration(spark, folder),
        run_sql(scores_sql.ISOTONIC_CALIBRATION, folder),
    )
