"""DuckDB SQL for the final results of the ``streams`` queries, run against views named after the source tables."""

from wardcast.queries.explanations_sql import TREE_SCORES
from wardcast.queries.features_sql import FIRST_STAY_COHORT, SIGNAL_STATS
from wardcast.queries.labels_sql import HORIZON_LABELS
from wardcast.queries.scores_sql import (
    BAND_COUNTS,
    CLEANED_SCORES,
    MODEL_KEY_SQL,
    RISK_CATEGORY,
)

TRIAGE_COUNTS = f"""
SELECT coalesce(s.feature_name, '(other)') AS feature_name,
       CASE WHEN s.itemid IS NULL THEN 'other_item'
            WHEN valuenum IS NULL OR isnan(valuenum) THEN 'no_value'
            WHEN c.stay_id IS NULL THEN 'outside_cohort'
            WHEN charttime NOT BETWEEN intime AND intime + INTERVAL 6 HOUR THEN 'outside_window'
            WHEN valuenum NOT BETWEEN low AND high THEN 'implausible'
            ELSE 'accepted' END AS verdict,
       count(*) AS n_rows
FROM chartevents e
LEFT JOIN signal_specs s ON s.itemid = e.itemid AND s.linksto = 'chartevents'
LEFT JOIN ({FIRST_STAY_COHORT}) c ON c.stay_id = e.stay_id
GROUP BY 1, 2
"""

CURRENT_LABELS = f"""
SELECT stay_id, horizon_hours, death_time, vasopressor_time, ventilation_time, deteriorated_composite, eligible
FROM ({HORIZON_LABELS})
"""

CURRENT_RISK_LIST = f"""
SELECT stay_id, n_readings, probability, {RISK_CATEGORY} AS risk_category
FROM (SELECT stay_id, sum(value_count)::BIGINT AS n_readings FROM ({SIGNAL_STATS}) GROUP BY stay_id)
JOIN ({TREE_SCORES}) USING (stay_id)
WHERE model_name = 'boosted'
"""

DAILY_ALERT_COUNTS = f"""
SELECT scored_at::DATE AS score_date, {MODEL_KEY_SQL}, {BAND_COUNTS}, count(*) - count(probability) AS n_unusable,
       max(probability) AS max_probability
FROM ({CLEANED_SCORES}) GROUP BY score_date, {MODEL_KEY_SQL}
"""
