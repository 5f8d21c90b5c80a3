"""DuckDB SQL equivalents of the ``labels`` queries, run against views named after the source tables."""

from wardcast.queries.features_sql import FIRST_STAY_COHORT, SIGNAL_STATS

OUTCOME_EVENTS = f"""
WITH cohort AS ({FIRST_STAY_COHORT})
SELECT stay_id, outcome, event_time, count(*) AS n_source_rows
FROM (
    SELECT stay_id, 'death' AS outcome, deathtime AS event_time
    FROM cohort JOIN admissions USING (hadm_id) WHERE deathtime IS NOT NULL
    UNION ALL
    SELECT stay_id, 'vasopressor', starttime FROM inputevents JOIN cohort USING (stay_id) JOIN d_items USING (itemid)
    WHERE regexp_matches(lower(label), 'norepinephrine|epinephrine|dopamine|dobutamine|vasopressin|phenylephrine')
    UNION ALL
    SELECT stay_id, 'ventilation', starttime
    FROM procedureevents JOIN cohort USING (stay_id) JOIN d_items USING (itemid)
    WHERE regexp_matches(lower(label), 'invasive.*vent|ventilation.*invasive'))
GROUP BY stay_id, outcome, event_time
"""

HORIZON_LABELS = f"""
WITH spans AS (
    SELECT subject_id, stay_id, intime, outtime, horizon_hours, intime + INTERVAL 6 HOUR AS prediction_start,
           intime + to_hours(6 + horizon_hours) AS prediction_end
    FROM (SELECT *, unnest([24, 36, 48]::BIGINT[]) AS horizon_hours FROM ({FIRST_STAY_COHORT}))),
timed AS (
    SELECT spans.*, min(event_time) FILTER (outcome = 'death') AS death_time,
           min(event_time) FILTER (outcome = 'vasopressor' AND event_time <= outtime) AS vasopressor_time,
           min(event_time) FILTER (outcome = 'ventilation' AND event_time <= outtime) AS ventilation_time
    FROM spans LEFT JOIN ({OUTCOME_EVENTS}) e
      ON e.stay_id = spans.stay_id AND event_time > prediction_start AND event_time <= prediction_end
    GROUP BY ALL)
SELECT *, (death_time IS NOT NULL)::BIGINT AS death_event,
       (vasopressor_time IS NOT NULL)::BIGINT AS vasopressor_event,
       (ventilation_time IS NOT NULL)::BIGINT AS ventilation_event,
       greatest(death_event, vasopressor_event, ventilation_event) AS deteriorated_composite,
       (deteriorated_composite = 1 OR outtime >= prediction_end)::BIGINT AS eligible
FROM timed
"""

ELIGIBLE_LABELS = f"SELECT * FROM ({HORIZON_LABELS}) WHERE eligible = 1"

PRIMARY_LABELS = f"SELECT * FROM ({ELIGIBLE_LABELS}) WHERE horizon_hours = 24"

LABEL_SUMMARY = f"""
SELECT horizon_hours, count(*) AS cohort_n, count(*) FILTER (eligible = 1) AS eligible_n,
       count(*) FILTER (eligible = 0) AS excluded_n,
       sum(eligible * deteriorated_composite)::BIGINT AS positive_n, sum(eligible * death_event)::BIGINT AS death_n,
       sum(eligible * vasopressor_event)::BIGINT AS vasopressor_n,
       sum(eligible * ventilation_event)::BIGINT AS ventilation_n,
       avg(deteriorated_composite) FILTER (eligible = 1) AS positive_rate,
       avg(death_event) FILTER (eligible = 1) AS death_rate
FROM ({HORIZON_LABELS})
GROUP BY horizon_hours
"""

ELIGIBILITY_PATTERNS = f"""
WITH courses AS (
    SELECT list(CASE WHEN deteriorated_composite = 1 THEN 'positive' WHEN eligible = 1 THEN 'negative'
                     ELSE 'censored' END ORDER BY horizon_hours) AS course
    FROM ({HORIZON_LABELS}) GROUP BY stay_id)
SELECT course[1] AS status_24, course[2] AS status_36, course[3] AS status_48, count(*) AS n_stays,
       count(*) / (SELECT count(*) FROM courses) AS cohort_share
FROM courses GROUP BY 1, 2, 3
"""

MONITORING_INTENSITY = f"""
SELECT feature_name, deteriorated_composite, count(*) AS n_stays, count(value_count) AS n_measured,
       avg((value_count IS NULL)::INT) AS missing_rate, avg(coalesce(value_count, 0)) AS mean_count,
       median(coalesce(value_count, 0)::DOUBLE) AS median_count, avg(value_mean) AS mean_value
FROM (SELECT *, unnest((SELECT list(feature_name) FROM signal_specs)) AS feature_name FROM ({PRIMARY_LABELS}))
LEFT JOIN ({SIGNAL_STATS}) USING (stay_id, feature_name)
GROUP BY feature_name, deteriorated_composite
"""

SPLIT_SUMMARY = f"""
WITH sizes AS (
    SELECT horizon_hours, count(*) AS n, sum(deteriorated_composite)::BIGINT AS p, (n + 4) // 5 AS t,
           (2 * t * p + n) // (2 * n) AS tp
    FROM ({ELIGIBLE_LABELS}) GROUP BY horizon_hours),
sides AS (
    SELECT horizon_hours, unnest(['train', 'test', 'all']) AS split, unnest([n - t, t, n]) AS n_rows,
           unnest([p - tp, tp, p]) AS n_positive
    FROM sizes)
SELECT horizon_hours, split, n_rows, n_rows AS n_patients, n_positive, n_positive / nullif(n_rows, 0) AS positive_rate
FROM sides
"""

CLASS_WEIGHTS = f"""
SELECT stay_id, horizon_hours, deteriorated_composite, n / (2 * own) AS balanced_weight,
       CASE WHEN deteriorated_composite = 1 THEN (n - own) / own ELSE 1 END AS positive_weight
FROM (SELECT *, count(*) OVER (PARTITION BY horizon_hours) AS n,
             count(*) OVER (PARTITION BY horizon_hours, deteriorated_composite) AS own
      FROM ({ELIGIBLE_LABELS}))
"""
