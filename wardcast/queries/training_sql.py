"""DuckDB SQL equivalents, over the source tables, of the ``training`` queries that do not fit a model."""

from wardcast.queries.features_sql import FEATURE_MATRIX, ONE_HOT_INDICATORS
from wardcast.queries.labels_sql import PRIMARY_LABELS

TRAINING_SET = f"""
SELECT m.stay_id, l.subject_id, feature, feature_value, death_event AS died_in_icu, deteriorated_composite
FROM ({FEATURE_MATRIX}) m JOIN ({PRIMARY_LABELS}) l ON l.stay_id = m.stay_id
"""

IMPUTATION_FILL_VALUES = f"""
SELECT feature, coalesce(median(feature_value) FILTER (NOT ends_with(feature, '_count')), 0) AS fill_value
FROM ({TRAINING_SET}) GROUP BY feature
UNION ALL
SELECT feature, median(indicator::DOUBLE) FROM ({ONE_HOT_INDICATORS}) SEMI JOIN ({PRIMARY_LABELS}) USING (stay_id)
GROUP BY feature
"""

IMPUTED_MATRIX = f"""
WITH cells AS MATERIALIZED (
    SELECT *, stay_id IN (SELECT stay_id FROM ({PRIMARY_LABELS})) AS is_fit FROM ({FEATURE_MATRIX})),
medians AS (
    SELECT feature, median(feature_value) AS middle FROM cells
    WHERE is_fit AND NOT ends_with(feature, '_count') GROUP BY feature)
SELECT stay_id, is_fit, feature, coalesce(feature_value, middle, 0) AS imputed_value
FROM cells LEFT JOIN medians USING (feature)
UNION ALL
SELECT stay_id, is_fit, feature || '_missing', (feature_value IS NULL)::DOUBLE
FROM cells WHERE NOT ends_with(feature, '_count')
"""

STANDARDIZED_FEATURES = f"""
WITH imputed AS MATERIALIZED ({IMPUTED_MATRIX}),
moments AS (
    SELECT feature, avg(imputed_value) AS center,
           CASE WHEN min(imputed_value) < max(imputed_value) THEN stddev_pop(imputed_value) END AS spread
    FROM imputed WHERE is_fit GROUP BY feature)
SELECT stay_id, is_fit, feature, (imputed_value - coalesce(center, 0)) / coalesce(spread, 1) AS scaled_value
FROM imputed LEFT JOIN moments USING (feature)
"""
