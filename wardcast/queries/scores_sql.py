"""DuckDB SQL equivalents of the ``scores`` queries, run against views named after the source tables."""

MODEL_KEY_SQL = "model_name, horizon_hours"
METRIC_COLUMNS_SQL = 'accuracy, "precision", recall, f1, roc_auc, pr_auc'
RISK_CATEGORY = """
CASE WHEN probability >= 0.5 THEN 'High' WHEN probability >= 0.3 THEN 'Moderate' WHEN probability >= 0 THEN 'Low' END
"""

CLEANED_SCORES = """
SELECT * REPLACE (CASE WHEN probability BETWEEN 0 AND 1 THEN probability END AS probability) FROM risk_scores
"""

USABLE_SCORES = f"SELECT * FROM ({CLEANED_SCORES}) WHERE probability IS NOT NULL"

LABELLED_SCORES = f"SELECT * FROM ({USABLE_SCORES}) WHERE outcome IN (0, 1)"


def build_metrics_sql(scores_sql: str, group_cols: str) -> str:
    """Build SQL for the counts and metrics of each group in ``scores_sql``; ROC-AUC uses the positives' mid-ranks."""
    return f"""
SELECT {group_cols}, count(*) AS n_rows, avg(outcome) AS positive_rate, avg(probability) AS mean_probability,
       count(*) FILTER (outcome = 1) AS n_positive, count(*) FILTER (outcome = 0) AS n_negative,
       count(*) FILTER (outcome = 1 AND probability >= 0.5) AS tp,
       count(*) FILTER (outcome = 0 AND probability >= 0.5) AS fp, n_positive - tp AS fn, n_negative - fp AS tn,
       (tp + tn) / n_rows AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(n_positive, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       (sum(mid_rank * outcome) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc,
       avg(share_above) FILTER (outcome = 1) AS pr_auc, pr_auc / nullif(positive_rate, 0) AS lift
FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank, avg(outcome) OVER falling AS share_above
      FROM ({scores_sql})
      WINDOW rising AS (PARTITION BY {group_cols} ORDER BY probability),
             falling AS (PARTITION BY {group_cols} ORDER BY probability DESC))
GROUP BY {group_cols}
"""


def build_reliability_sql(scores_sql: str, group_cols: str) -> str:
    """Build SQL for the decile reliability bins of each group in ``scores_sql``."""
    return f"""
WITH judged AS MATERIALIZED ({scores_sql}),
edges AS (
    SELECT {group_cols}, [sorted[(len(sorted) - 1) * k // 10 + 1] FOR k IN range(1, 10)] AS edges
    FROM (SELECT {group_cols}, list(probability ORDER BY probability) AS sorted FROM judged GROUP BY {group_cols}))
SELECT {group_cols}, bin, count(*) AS n_rows, min(probability) AS min_probability, max(probability) AS max_probability,
       avg(probability) AS mean_probability, avg(outcome) AS observed_rate
FROM (SELECT judged.*, len([edge FOR edge IN edges IF edge < probability]) AS bin FROM judged JOIN edges USING ({group_cols}))
GROUP BY {group_cols}, bin
"""


def build_isotonic_sql(train_sql: str, target_sql: str) -> str:
    """Build SQL that fits isotonic calibration on ``train_sql`` and applies it to ``target_sql``.

    The fitted values are the slopes of the lower convex hull of cumulative positives against cumulative rows.
    The hull is found by repeatedly removing points that lie on or above the chord between their neighbours.
    """
    return f"""
WITH RECURSIVE cumulated AS MATERIALIZED (
    SELECT {MODEL_KEY_SQL}, probability AS score, (sum(count(*)) OVER along)::BIGINT AS x,
           (sum(sum(outcome)) OVER along)::BIGINT AS y
    FROM ({train_sql}) GROUP BY {MODEL_KEY_SQL}, probability
    WINDOW along AS (PARTITION BY {MODEL_KEY_SQL} ORDER BY probability)),
peeled({MODEL_KEY_SQL}, x, y, n_before, is_final) AS (
    SELECT *, 0::BIGINT, false
    FROM (SELECT {MODEL_KEY_SQL}, x, y FROM cumulated UNION SELECT {MODEL_KEY_SQL}, 0, 0 FROM cumulated)
    UNION ALL
    SELECT {MODEL_KEY_SQL}, x, y, count(*) OVER whole, count(*) OVER whole = n_before
    FROM peeled WHERE NOT is_final
    WINDOW whole AS (PARTITION BY {MODEL_KEY_SQL}), along AS (PARTITION BY {MODEL_KEY_SQL} ORDER BY x)
    QUALIFY coalesce((y - lag(y) OVER along) * (lead(x) OVER along - x)
                     < (lead(y) OVER along - y) * (x - lag(x) OVER along), true)),
hull AS (
    SELECT {MODEL_KEY_SQL}, -x AS backwards, (y - lag(y) OVER along) / (x - lag(x) OVER along) AS fitted
    FROM peeled WHERE is_final
    WINDOW along AS (PARTITION BY {MODEL_KEY_SQL} ORDER BY x)),
knots AS (
    SELECT {MODEL_KEY_SQL}, score, fitted, lead(score) OVER along AS next_score, lead(fitted) OVER along AS next_fitted,
           CASE WHEN row_number() OVER along = 1 THEN -1 ELSE score END AS probability
    FROM (SELECT *, -x AS backwards FROM cumulated) ASOF JOIN hull USING ({MODEL_KEY_SQL}, backwards)
    WINDOW along AS (PARTITION BY {MODEL_KEY_SQL} ORDER BY score))
SELECT target.*,
       fitted + coalesce((next_fitted - fitted) * greatest(target.probability - score, 0) / (next_score - score), 0)
           AS calibrated_probability
FROM ({target_sql}) target ASOF LEFT JOIN knots USING ({MODEL_KEY_SQL}, probability)
"""


RISK_MONITOR = f"""
SELECT {MODEL_KEY_SQL}, stay_id, probability,
       CASE WHEN probability IS NOT NULL
            THEN row_number() OVER (PARTITION BY {MODEL_KEY_SQL} ORDER BY probability DESC NULLS LAST, stay_id)
       END AS risk_rank,
       {RISK_CATEGORY} AS risk_category, printf('%.1f%%', probability * 100) AS risk_text
FROM ({CLEANED_SCORES})
"""

BAND_COUNTS = """
count(*) FILTER (probability >= 0.5) AS n_high,
count(*) FILTER (probability >= 0.3 AND probability < 0.5) AS n_moderate,
count(*) FILTER (probability < 0.3) AS n_low
"""

RISK_BAND_COUNTS = f"""
SELECT {MODEL_KEY_SQL}, count(probability) AS n_monitored, count(*) - count(probability) AS n_unusable, {BAND_COUNTS},
       n_high > 0 AS alert
FROM ({CLEANED_SCORES}) GROUP BY {MODEL_KEY_SQL}
"""

REPRESENTATIVE_CASES = f"""
SELECT {MODEL_KEY_SQL}, case_type, stay_id, probability, count(*) OVER (PARTITION BY {MODEL_KEY_SQL}, case_type) AS n_candidates
FROM (SELECT *, CASE WHEN probability >= 0.5 THEN 'true_positive' ELSE 'false_negative' END AS case_type
      FROM ({USABLE_SCORES}) WHERE outcome = 1)
QUALIFY row_number() OVER (PARTITION BY {MODEL_KEY_SQL}, case_type
                           ORDER BY CASE WHEN probability >= 0.5 THEN -probability ELSE probability END, stay_id) = 1
"""

MODEL_METRICS = build_metrics_sql(LABELLED_SCORES, MODEL_KEY_SQL)

THRESHOLD_METRICS = f'SELECT {MODEL_KEY_SQL}, tp, fp, fn, tn, accuracy, "precision", recall, f1 FROM ({MODEL_METRICS})'

EXACT_ROC_AUC = (
    f"SELECT {MODEL_KEY_SQL}, n_positive, n_negative, roc_auc FROM ({MODEL_METRICS})"
)

AVERAGE_PRECISION = f"SELECT {MODEL_KEY_SQL}, n_rows, positive_rate AS prevalence, pr_auc, lift FROM ({MODEL_METRICS})"

MODEL_COMPARISON = f"""
SELECT {MODEL_KEY_SQL}, n_rows, {METRIC_COLUMNS_SQL},
       roc_auc IS NOT NULL
       AND row_number() OVER (PARTITION BY horizon_hours ORDER BY roc_auc DESC NULLS LAST, model_name) = 1 AS is_best
FROM ({MODEL_METRICS})
"""

SCORES_WITH_CARE_UNIT = f"""
SELECT s.*, coalesce(first_careunit, '(unknown)') AS care_unit
FROM ({LABELLED_SCORES}) s LEFT JOIN icustays ON icustays.stay_id = s.stay_id
"""

METRICS_BY_CARE_UNIT = f"""
SELECT {MODEL_KEY_SQL}, care_unit, n_rows, positive_rate, mean_probability, {METRIC_COLUMNS_SQL}
FROM ({build_metrics_sql(SCORES_WITH_CARE_UNIT, f"{MODEL_KEY_SQL}, care_unit")})
"""

THRESHOLD_SWEEP = f"""
SELECT {MODEL_KEY_SQL}, threshold_percent, count(*) FILTER (alerts) AS n_alerts, count(*) FILTER (alerts AND outcome = 1) AS tp,
       avg(alerts::INT) AS alert_rate, coalesce(avg(outcome) FILTER (alerts), 0) AS "precision",
       coalesce(avg(alerts::INT) FILTER (outcome = 1), 0) AS recall,
       coalesce(avg(1 - alerts::INT) FILTER (outcome = 0), 0) AS specificity
FROM (SELECT *, probability >= threshold_percent / 100::DOUBLE AS alerts
      FROM (SELECT *, unnest(range(5, 100, 5)) AS threshold_percent FROM ({LABELLED_SCORES})))
GROUP BY {MODEL_KEY_SQL}, threshold_percent
"""

ROC_POINTS = f"""
WITH steps AS (
    SELECT {MODEL_KEY_SQL}, probability AS threshold, sum(outcome) AS positives, sum(1 - outcome) AS negatives
    FROM ({LABELLED_SCORES}) GROUP BY {MODEL_KEY_SQL}, probability)
SELECT {MODEL_KEY_SQL}, row_number() OVER along - 1 AS point, threshold,
       (sum(positives) OVER along)::BIGINT AS tp, (sum(negatives) OVER along)::BIGINT AS fp,
       fp / nullif(sum(negatives) OVER whole, 0) AS fpr, tp / nullif(sum(positives) OVER whole, 0) AS tpr
FROM (SELECT * FROM steps UNION SELECT {MODEL_KEY_SQL}, NULL, 0, 0 FROM steps)
WINDOW whole AS (PARTITION BY {MODEL_KEY_SQL}), along AS (PARTITION BY {MODEL_KEY_SQL} ORDER BY threshold DESC NULLS FIRST)
"""

RELIABILITY_BINS = build_reliability_sql(LABELLED_SCORES, MODEL_KEY_SQL)

ISOTONIC_CALIBRATION = f"""
SELECT {MODEL_KEY_SQL}, stay_id, probability, calibrated_probability FROM ({build_isotonic_sql(LABELLED_SCORES, USABLE_SCORES)})
"""

EARLY_SCORES = f"{LABELLED_SCORES} AND scored_at < TIMESTAMP '2024-01-01'"

LATER_SCORES = f"{LABELLED_SCORES} AND scored_at >= TIMESTAMP '2024-01-01'"

LATER_SCORES_BY_STAGE = f"""
SELECT {MODEL_KEY_SQL}, outcome, unnest(['raw', 'calibrated']) AS stage,
       unnest([mapped.probability, round(calibrated_probability, 12)]) AS probability
FROM ({build_isotonic_sql(EARLY_SCORES, LATER_SCORES)}) mapped
WHERE calibrated_probability IS NOT NULL
"""

CALIBRATION_BEFORE_AFTER = f"""
WITH staged AS MATERIALIZED ({LATER_SCORES_BY_STAGE})
SELECT {MODEL_KEY_SQL}, stage, n_rows, {METRIC_COLUMNS_SQL}, gap / n_rows AS calibration_error
FROM ({build_metrics_sql("FROM staged", f"{MODEL_KEY_SQL}, stage")})
JOIN (SELECT {MODEL_KEY_SQL}, stage, sum(n_rows * abs(mean_probability - observed_rate)) AS gap
      FROM ({build_reliability_sql("FROM staged", f"{MODEL_KEY_SQL}, stage")}) GROUP BY {MODEL_KEY_SQL}, stage) USING ({MODEL_KEY_SQL}, stage)
"""

PAIRED_AUC_TEST = f"""
WITH shared AS MATERIALIZED (
    SELECT horizon_hours, a.model_name AS model_a, b.model_name AS model_b, stay_id, outcome,
           a.probability AS score_a, b.probability AS score_b
    FROM ({LABELLED_SCORES}) a JOIN ({LABELLED_SCORES}) b USING (horizon_hours, stay_id, outcome)
    WHERE a.model_name < b.model_name),
placed AS (
    SELECT own.horizon_hours, own.model_a, own.model_b, own.stay_id, own.outcome,
           avg((1 + sign(own.score_a - other.score_a) * (own.outcome - other.outcome)) / 2) AS place_a,
           avg((1 + sign(own.score_b - other.score_b) * (own.outcome - other.outcome)) / 2) AS place_b
    FROM shared own LEFT JOIN shared other ON other.horizon_hours = own.horizon_hours
     AND other.model_a = own.model_a AND other.model_b = own.model_b AND other.outcome = 1 - own.outcome
    GROUP BY ALL)
SELECT horizon_hours, model_a, model_b,
       count(*) FILTER (outcome = 1) AS n_positive, count(*) FILTER (outcome = 0) AS n_negative,
       avg(place_a) FILTER (outcome = 1) AS auc_a, avg(place_b) FILTER (outcome = 1) AS auc_b,
       auc_a - auc_b AS difference,
       sqrt(var_samp(place_a - place_b) FILTER (outcome = 1) / n_positive
            + var_samp(place_a - place_b) FILTER (outcome = 0) / n_negative) AS standard_error,
       1.96 * standard_error AS margin_95
FROM placed GROUP BY horizon_hours, model_a, model_b
"""
