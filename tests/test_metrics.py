"""Tests for metrics and monitoring tables against hand-computed results and pairwise definitions."""

import numpy as np
import pytest

from tests.support import get_data_folder, frame, pairwise_auc, collect_sorted
from wardcast.operators import metrics, monitor
from wardcast.queries import explanations, scores
from wardcast.sources.tables import SourceTables


@pytest.fixture(scope="module")
def eight(spark):
    rows = zip(
        range(8), [0.9, 0.8, 0.8, 0.5, 0.4, 0.3, 0.3, 0.1], [1, 1, 0, 1, 0, 1, 0, 0]
    )
    return frame(
        spark, "stay_id bigint, probability double, outcome bigint", list(rows)
    )


@pytest.fixture(scope="module")
def hard_groups():
    """Return edge-case score groups: continuous, heavily tied, narrow-range, very small and single-class."""
    rng = np.random.default_rng(3)
    latent = rng.random(30_000)
    outcome = (rng.random(len(latent)) < latent**3).astype(int)
    return [
        (latent, outcome),
        (latent.round(1), outcome),
        (0.5 + latent * 1e-12, outcome),
        (np.array([0.2, 0.2, 0.7]), np.array([0, 1, 1])),
        (latent[:50], np.zeros(50, dtype=int)),
    ]


@pytest.fixture(scope="module")
def hard_scores(spark, hard_groups):
    rows = [
        (i, p, int(y)) for i, group in enumerate(hard_groups) for p, y in zip(*group)
    ]
    return (
        frame(spark, "part bigint, probability double, outcome bigint", rows)
        .repartition(6)
        .checkpoint()
    )


def test_evaluate_returns_expected_metrics(eight):
    result = metrics.evaluate(eight, ()).first()
    assert [result[name] for name in metrics.METRIC_NAMES] == pytest.approx(
        [0.75] * 5 + [0.747024], abs=1e-6
    )


def test_roc_points_start_at_origin_and_keep_collinear_points(eight):
    points = metrics.compute_roc_points(metrics.build_score_curve(eight, ()), ())
    expected = [
        (0, 0),
        (0, 0.25),
        (0.25, 0.5),
        (0.25, 0.75),
        (0.5, 0.75),
        (0.75, 1),
        (1, 1),
    ]
    assert collect_sorted(points, "fpr", "tpr") == expected


def test_tied_scores_share_a_reliability_bin(eight):
    bins = metrics.compute_reliability_bins(
        metrics.build_score_curve(eight, ()), (), bins=4
    )
    assert collect_sorted(bins, "bin", "n_rows", "observed_rate") == [
        (0, 3, 1 / 3),
        (1, 1, 0),
        (2, 3, 2 / 3),
        (3, 1, 1),
    ]


def test_risk_band_counts_and_representative_cases(eight):
    assert collect_sorted(
        monitor.summarize_risk_bands(eight, ()),
        "n_high",
        "n_moderate",
        "n_low",
        "alert",
    ) == [(4, 3, 1, True)]
    cases = monitor.select_representative_cases(eight, ())
    assert collect_sorted(cases, "case_type", "probability") == [
        ("false_negative", 0.3),
        ("true_positive", 0.9),
    ]


@pytest.mark.parametrize("query", [scores.risk_monitor, scores.risk_band_counts])
def test_moderate_threshold_must_be_below_high_threshold(spark, ward_folder, query):
    with pytest.raises(ValueError, match="below the high"):
        query(spark, ward_folder, moderate=0.5, high=0.5)


def test_top_risk_lookup_uses_requested_stays_instead_of_highest_risk(
    spark, ward_folder
):
    requested_df = frame(spark, "stay_id bigint", [(71,), (51,), (51,), (12,)])
    result = explanations.top_risk_lookup(spark, ward_folder, requested_df).where(
        "model_name = 'oak' AND feature = 'age'"
    )
    expected = [(1, 51, "High", 30), (2, 71, "Moderate", 20)]
    assert (
        collect_sorted(result, "risk_rank", "stay_id", "risk_category", "raw_value")
        == expected
    )


def test_exact_and_approx_roc_auc_match_pairwise_auc(hard_scores, hard_groups):
    expected = [pairwise_auc(*group) for group in hard_groups[:-1]] + [None]
    exact = collect_sorted(metrics.evaluate(hard_scores, ["part"]), "part", "roc_auc")
    approximate = collect_sorted(
        metrics.approx_roc_auc(hard_scores, ["part"]), "part", "roc_auc_estimate"
    )
    assert [auc for _, auc in exact] == pytest.approx(expected, abs=1e-12)
    assert [auc for _, auc in approximate] == pytest.approx(expected, abs=0.005)


def test_approx_deciles_are_observed_scores_within_rank_tolerance(
    hard_scores, hard_groups
):
    result = metrics.approx_deciles(hard_scores, ["part"]).collect()
    assert len(result) == 9 * len(hard_groups)
    for group_id, decile, n_rows, edge in result:
        values = hard_groups[group_id][0]
        assert n_rows == len(values) and edge in values
        assert (
            np.mean(values < edge) - 0.005
            <= decile / 10
            <= np.mean(values <= edge) + 0.005
        )


@pytest.mark.parametrize("is_hand_made", [True, False])
def test_approx_queries_cover_every_group_in_score_log(
    spark, ward_folder, is_hand_made
):
    folder = ward_folder if is_hand_made else get_data_folder("sf0.01")
    score_log = (
        metrics.filter_labelled_scores(SourceTables(spark, folder).read("risk_scores"))
        .toArrow()
        .to_pandas()
    )
    month = score_log.scored_at.map(lambda timestamp: timestamp.date().replace(day=1))
    expected = {
        key: (
            pairwise_auc(group.probability, group.outcome)
            if group.outcome.nunique() == 2
            else None
        )
        for key, group in score_log.groupby(["model_name", "horizon_hours", month])
    }
    estimates = {
        row[:3]: row.roc_auc_estimate
        for row in scores.approx_roc_auc(spark, folder).collect()
    }
    assert estimates == pytest.approx(expected, abs=0.005)
    assert scores.approx_score_deciles(spark, folder).count() == 9 * len(
        {key[:2] for key in expected}
    )


def test_paired_auc_test_matches_hand_calculation(spark):
    scores_by_model = {"a": [0.9, 0.6, 0.5, 0.1], "b": [0.9, 0.4, 0.4, 0.7]}
    rows = [
        (model, stay_id, score, int(stay_id < 2))
        for model, model_scores in scores_by_model.items()
        for stay_id, score in enumerate(model_scores)
    ]
    scored = frame(
        spark,
        "model_name string, stay_id bigint, probability double, outcome bigint",
        rows,
    )
    # DeLong placement values are all 1 for model a. For b, they are 1 and 1/4 (positives), 3/4 and 1/2 (negatives).
    std_error = np.sqrt(np.var([0, 0.75], ddof=1) / 2 + np.var([0.25, 0.5], ddof=1) / 2)
    (result,) = collect_sorted(metrics.paired_auc_test(scored, []))
    assert result == pytest.approx(
        ("a", "b", 2, 2, 1, 0.625, 0.375, std_error, 1.96 * std_error)
    )
