"""DuckDB SQL equivalents of the ``features`` queries, run against views named after the source tables."""

FIRST_STAY_COHORT = """
SELECT subject_id, hadm_id, stay_id, first_careunit, intime, outtime,
       (epoch_us(outtime) - epoch_us(intime)) // 3600000000 AS los_hours
FROM (SELECT * FROM icustays
      QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY intime NULLS FIRST, stay_id) = 1)
WHERE outtime >= intime + INTERVAL 12 HOUR
"""

COHORT_ATTRITION = """
SELECT CASE WHEN outtime >= intime + INTERVAL 12 HOUR THEN 'included' WHEN outtime >= intime THEN 'too_short'
            WHEN outtime < intime THEN 'ends_before_start' ELSE 'unknown_time' END AS fate,
       count(*) AS n_patients, count(*) / (SELECT count(DISTINCT subject_id) FROM icustays) AS patient_share
FROM (SELECT DISTINCT ON (subject_id) * FROM icustays ORDER BY subject_id, intime NULLS FIRST, stay_id)
GROUP BY fate
"""

COHORT_DEMOGRAPHICS = f"""
SELECT c.stay_id, c.subject_id, c.first_careunit, p.gender, p.anchor_age AS age, a.admission_type
FROM ({FIRST_STAY_COHORT}) c
JOIN patients p ON p.subject_id = c.subject_id
JOIN admissions a ON a.hadm_id = c.hadm_id
"""

COHORT_VITALS = f"""
SELECT e.stay_id, e.itemid, e.charttime, e.valuenum, s.feature_name,
       (epoch_us(e.charttime) - epoch_us(c.intime)) / 3600000000::DOUBLE AS offset_hours
FROM chartevents e
JOIN ({FIRST_STAY_COHORT}) c ON c.stay_id = e.stay_id
JOIN signal_specs s ON s.itemid = e.itemid AND s.linksto = 'chartevents'
WHERE NOT isnan(e.valuenum)
"""

WINDOW_VITALS = f"SELECT * FROM ({COHORT_VITALS}) WHERE offset_hours BETWEEN 0 AND 6"

WINDOW_LABS = f"""
SELECT e.labevent_id, c.stay_id, e.hadm_id, e.itemid, e.charttime, e.valuenum, s.feature_name,
       (epoch_us(e.charttime) - epoch_us(c.intime)) / 3600000000::DOUBLE AS offset_hours
FROM labevents e
JOIN ({FIRST_STAY_COHORT}) c ON c.hadm_id = e.hadm_id
JOIN signal_specs s ON s.itemid = e.itemid AND s.linksto = 'labevents'
WHERE NOT isnan(e.valuenum) AND e.charttime BETWEEN c.intime AND c.intime + INTERVAL 6 HOUR
"""

READINGS_WITH_RANGES = f"""
SELECT r.stay_id, r.feature_name, r.charttime, r.offset_hours, r.valuenum, s.low, s.high
FROM (({WINDOW_VITALS}) UNION ALL BY NAME ({WINDOW_LABS})) r
JOIN signal_specs s ON s.itemid = r.itemid
"""

IMPLAUSIBLE_COUNTS = f"""
SELECT feature_name, count(*) AS n_readings,
       count(*) FILTER (valuenum < low) AS n_below,
       count(*) FILTER (valuenum > high) AS n_above,
       count(*) FILTER (valuenum NOT BETWEEN low AND high) AS n_dropped,
       count(DISTINCT stay_id) FILTER (valuenum NOT BETWEEN low AND high) AS n_stays_affected
FROM ({READINGS_WITH_RANGES})
GROUP BY feature_name
HAVING n_dropped > 0
"""

SIGNAL_STATS = f"""
SELECT stay_id, feature_name,
       CASE WHEN min(valuenum) = max(valuenum) THEN min(valuenum) ELSE avg(valuenum) END AS value_mean,
       min(valuenum) AS value_min, max(valuenum) AS value_max, count(*) AS value_count,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) AS value_last
FROM ({READINGS_WITH_RANGES})
WHERE valuenum BETWEEN low AND high
GROUP BY stay_id, feature_name
"""

SIGNAL_TRENDS = f"""
SELECT stay_id, feature_name, stddev_samp(valuenum) AS value_stddev,
       CASE WHEN count(DISTINCT charttime) > 1 THEN covar_pop(valuenum, offset_hours) / var_pop(offset_hours) END
           AS slope_per_hour,
       count(*) / 6 AS readings_per_hour, count(DISTINCT least(floor(offset_hours), 5)) / 6 AS completeness
FROM ({READINGS_WITH_RANGES})
WHERE valuenum BETWEEN low AND high
GROUP BY stay_id, feature_name
"""

STAY_CATEGORIES = f"""
SELECT stay_id, unnest(['first_careunit_' || first_careunit, 'admission_type_' || admission_type]) AS feature
FROM ({COHORT_DEMOGRAPHICS})
"""

ONE_HOT_INDICATORS = f"""
WITH held AS ({STAY_CATEGORIES}),
asked AS (SELECT stay_id, unnest((SELECT list(DISTINCT feature) FROM held WHERE feature IS NOT NULL)) AS feature
          FROM ({FIRST_STAY_COHORT}))
SELECT asked.stay_id, asked.feature, (held.stay_id IS NOT NULL)::BIGINT AS indicator
FROM asked LEFT JOIN held ON held.stay_id = asked.stay_id AND held.feature = asked.feature
"""

EXTRACT_PROFILES = f"""
SELECT 'cohort' AS stage_table, count(*) AS n_rows, count(DISTINCT stay_id) AS n_stays,
       NULL::DOUBLE AS min_offset_hours, NULL::DOUBLE AS max_offset_hours
FROM ({FIRST_STAY_COHORT})
UNION ALL SELECT 'demographics', count(*), count(DISTINCT stay_id), NULL, NULL FROM ({COHORT_DEMOGRAPHICS})
UNION ALL SELECT 'vitals_raw', count(*), count(DISTINCT stay_id), min(offset_hours), max(offset_hours)
FROM ({WINDOW_VITALS})
UNION ALL SELECT 'labs_raw', count(*), count(DISTINCT stay_id), min(offset_hours), max(offset_hours)
FROM ({WINDOW_LABS})
"""

FEATURE_MATRIX = f"""
WITH stats AS MATERIALIZED ({SIGNAL_STATS}),
stays AS MATERIALIZED (
    SELECT c.stay_id, d.subject_id, d.gender, d.age
    FROM ({FIRST_STAY_COHORT}) c LEFT JOIN ({COHORT_DEMOGRAPHICS}) d ON d.stay_id = c.stay_id),
asked AS (SELECT *, unnest((SELECT list(feature_name) FROM signal_specs)) AS feature_name FROM stays)
SELECT stay_id, subject_id, feature_name || unnest(['_mean', '_min', '_max', '_count', '_last']) AS feature,
       unnest([value_mean, value_min, value_max, value_count::DOUBLE, value_last]) AS feature_value
FROM asked LEFT JOIN stats USING (stay_id, feature_name)
UNION ALL
SELECT stays.stay_id, subject_id, unnest(['gender', 'age', 'n_diagnoses', 'shock_index']),
       unnest([coalesce(gender = 'M', false)::DOUBLE, age::DOUBLE, 0, pulse.value_last / nullif(sbp.value_last, 0)])
FROM stays
LEFT JOIN stats pulse ON pulse.stay_id = stays.stay_id AND pulse.feature_name = 'heart_rate'
LEFT JOIN stats sbp ON sbp.stay_id = stays.stay_id AND sbp.feature_name = 'sbp'
"""
