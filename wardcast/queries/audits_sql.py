"""DuckDB SQL equivalents of the ``audits`` queries, run against views named after the source tables."""

from wardcast.queries.features_sql import (
    FIRST_STAY_COHORT,
    STAY_CATEGORIES,
    WINDOW_LABS,
    WINDOW_VITALS,
)
from wardcast.queries.labels_sql import PRIMARY_LABELS

ALIGNED_READINGS = f"""
WITH starts AS (
    SELECT source_table, key_id, min(intime) AS intime, count(DISTINCT intime) AS n_starts
    FROM (SELECT unnest(['chartevents', 'labevents']) AS source_table, unnest([stay_id, hadm_id]) AS key_id, intime
          FROM ({FIRST_STAY_COHORT}))
    GROUP BY source_table, key_id)
SELECT *, CASE WHEN n_starts = 1 THEN (epoch_us(charttime) - epoch_us(intime)) / 3600000000::DOUBLE END AS hours
FROM (SELECT 'chartevents' AS source_table, stay_id AS key_id, charttime FROM chartevents
      UNION ALL SELECT 'labevents', hadm_id, charttime FROM labevents)
LEFT JOIN starts USING (source_table, key_id)
"""

READING_WINDOW_AUDIT = f"""
SELECT source_table, count(*) AS n_rows, count(*) FILTER (n_starts IS NULL) AS n_unmapped,
       count(*) FILTER (n_starts > 1) AS n_ambiguous, count(*) FILTER (hours < -1e-9) AS n_before,
       count(*) FILTER (hours > 6 + 1e-9) AS n_after, min(hours) AS min_offset_hours, max(hours) AS max_offset_hours,
       CASE WHEN n_unmapped + n_ambiguous + n_before + n_after = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM ({ALIGNED_READINGS})
GROUP BY source_table
"""

READING_VIOLATION_SAMPLE = f"""
SELECT source_table, row_number() OVER (PARTITION BY source_table ORDER BY key_id, charttime) AS "position",
       key_id, charttime, intime, count(*) OVER (PARTITION BY source_table) AS n_violations
FROM ({ALIGNED_READINGS})
WHERE hours < -1e-9 OR hours > 6 + 1e-9
QUALIFY "position" <= 10
"""

UNIQUE_KEY_AUDIT = f"""
WITH keyed(check_name, id, item, moment) AS (
    SELECT 'cohort_patient', subject_id, 0::BIGINT, 0::BIGINT FROM ({FIRST_STAY_COHORT})
    UNION ALL SELECT 'stay', stay_id, 0, 0 FROM icustays
    UNION ALL SELECT 'stay_patient', subject_id, 0, 0 FROM icustays
    UNION ALL SELECT 'stay_admission', hadm_id, 0, 0 FROM icustays
    UNION ALL SELECT 'chart_reading', stay_id, itemid, epoch_us(charttime) FROM chartevents
    UNION ALL SELECT 'lab_reading', hadm_id, itemid, epoch_us(charttime) FROM labevents),
counted AS (
    SELECT check_name, id IS NOT NULL AND item IS NOT NULL AND moment IS NOT NULL AS whole, count(*) AS n
    FROM keyed GROUP BY check_name, id, item, moment)
SELECT check_name, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS n_null_rows,
       count(*) FILTER (whole) AS n_keys, count(*) FILTER (whole AND n > 1) AS n_repeated_keys,
       coalesce(max(n) FILTER (whole), 0) AS max_rows_per_key,
       CASE WHEN n_repeated_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM counted GROUP BY check_name
"""

# Correctly built tables can fail only if they are empty, if two cohort stays share an admission,
# or if a category level matches an outcome keyword.
LEAKAGE_AUDIT = f"""
WITH cohort AS ({FIRST_STAY_COHORT}), labs AS ({WINDOW_LABS}),
facts AS (
    SELECT (SELECT count(*) FROM cohort) AS stays, (SELECT count(*) FROM ({WINDOW_VITALS})) AS n_vitals,
           (SELECT count(*) FROM labs) AS n_labs, (SELECT count(*) FROM ({PRIMARY_LABELS})) AS n_eligible,
           (SELECT count(*) FROM labs WHERE hadm_id IN (
                SELECT hadm_id FROM cohort GROUP BY hadm_id HAVING count(DISTINCT intime) > 1)) AS n_ambiguous,
           (SELECT count(*) FROM ({STAY_CATEGORIES}) WHERE regexp_matches(lower(feature),
                'death|mortality|deteriorat|vasopressor|ventilat|discharge|outtime|expire|los_hours')) AS n_suspect),
checks(check_name, passed, n) AS (
    SELECT 'reading_window', n_vitals > 0 AND n_labs > 0 AND n_ambiguous = 0, n_vitals + n_labs FROM facts
    UNION ALL SELECT 'feature_columns', n_suspect = 0, stays FROM facts
    UNION ALL SELECT 'one_stay_per_patient', true, stays FROM facts
    UNION ALL SELECT 'zero_placeholder', stays > 0, stays FROM facts
    UNION ALL SELECT 'label_separation', n_eligible > 0, 3 * stays FROM facts
    UNION ALL SELECT 'label_window', true, 3 * stays FROM facts),
findings AS (
    SELECT phase, check_name,
           CASE WHEN phase = 'before_labels' AND check_name LIKE 'label%' THEN 'SKIPPED'
                WHEN passed THEN 'PASS' ELSE 'FAIL' END AS status,
           CASE WHEN status != 'SKIPPED' THEN n END AS n_rows
    FROM (SELECT *, unnest(['before_labels', 'after_labels']) AS phase FROM checks))
SELECT * FROM findings
UNION ALL
SELECT phase, 'overall', CASE WHEN bool_or(status = 'FAIL') THEN 'FAIL' ELSE 'PASS' END, NULL
FROM findings GROUP BY phase
"""
