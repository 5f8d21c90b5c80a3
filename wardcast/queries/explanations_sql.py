"""DuckDB SQL equivalents of the ``explanations`` queries, run against views named after the source tables."""

from wardcast.clinical import DEPENDENCE_PREFERENCES, REPORT_LABELS
from wardcast.queries.features_sql import (
    FEATURE_MATRIX,
    FIRST_STAY_COHORT,
    STAY_CATEGORIES,
)
from wardcast.queries.labels_sql import (
    ELIGIBLE_LABELS,
    HORIZON_LABELS,
    OUTCOME_EVENTS,
    PRIMARY_LABELS,
)
from wardcast.queries.scores_sql import (
    MODEL_KEY_SQL,
    RISK_CATEGORY,
    METRIC_COLUMNS_SQL,
    USABLE_SCORES,
    build_metrics_sql,
)

MODEL_INPUTS = f"""
WITH asked AS (
    SELECT stay_id, feature, fill_value, regexp_replace(feature, '_missing$', '') AS base
    FROM (SELECT stay_id, unnest((SELECT list(feature) FROM model_features)) AS feature FROM ({FIRST_STAY_COHORT}))
    JOIN model_features USING (feature)),
looked_up AS (
    SELECT asked.*,
           CASE WHEN ends_with(base, '_missing') THEN 0
                WHEN starts_with(base, 'first_careunit_') OR starts_with(base, 'admission_type_')
                THEN (held.stay_id IS NOT NULL)::DOUBLE ELSE m.feature_value END AS base_value
    FROM asked
    LEFT JOIN ({FEATURE_MATRIX}) m ON m.stay_id = asked.stay_id AND m.feature = base
    LEFT JOIN ({STAY_CATEGORIES}) held ON held.stay_id = asked.stay_id AND held.feature = base)
SELECT stay_id, feature, CASE WHEN feature = base THEN base_value ELSE (base_value IS NULL)::DOUBLE END AS raw_value,
       coalesce(raw_value, fill_value) AS input_value
FROM looked_up
"""

SCALED_INPUTS = f"""
SELECT stay_id, feature, coefficient, (input_value - center) / spread AS scaled_value
FROM ({MODEL_INPUTS}) JOIN model_features USING (feature)
"""

LINEAR_SCORES = f"""
SELECT stay_id, -0.2 + sum(coefficient * scaled_value) AS margin, 1 / (1 + exp(-margin)) AS probability,
       (probability >= 0.5)::BIGINT AS prediction
FROM ({SCALED_INPUTS}) GROUP BY stay_id
"""

TREE_NODES = """
SELECT model_name, tree_id, node_id, weight, unnest(node)
FROM (SELECT model_name, tree_id, weight, unnest(range(len(nodes))) AS node_id, unnest(nodes) AS node
      FROM (SELECT *, CASE model_name WHEN 'forest' THEN 1 / count(*) OVER (PARTITION BY model_name)
                                      ELSE 1 END AS weight
            FROM model_trees))
"""

TREE_SCORES = f"""
WITH RECURSIVE inputs AS MATERIALIZED ({MODEL_INPUTS}), tree_nodes AS MATERIALIZED ({TREE_NODES}),
visited(stay_id, tree_id, node_id) AS (
    SELECT stay_id, unnest((SELECT list(tree_id) FROM model_trees)), 0 FROM (SELECT DISTINCT stay_id FROM inputs)
    UNION ALL
    SELECT v.stay_id, v.tree_id, CASE WHEN input_value <= threshold THEN left_child ELSE right_child END
    FROM visited v JOIN tree_nodes n USING (tree_id, node_id)
    LEFT JOIN inputs i ON i.stay_id = v.stay_id AND i.feature = n.feature
    WHERE n.feature IS NOT NULL)
SELECT stay_id, model_name, sum(leaf_value * weight) AS raw_output,
       CASE model_name WHEN 'forest' THEN raw_output ELSE 1 / (1 + exp(-raw_output)) END AS probability,
       (probability >= 0.5)::BIGINT AS prediction
FROM visited JOIN tree_nodes USING (tree_id, node_id)
GROUP BY stay_id, model_name
"""

WARNING_LEAD_TIMES = f"""
WITH treated AS (
    SELECT stay_id, min(event_time) AS since FROM ({OUTCOME_EVENTS}) WHERE outcome != 'death' GROUP BY stay_id),
worsenings AS (
    SELECT horizon_hours, prediction_start, prediction, coalesce(since <= prediction_start, false) AS already_treated,
           unnest(['death', 'vasopressor', 'ventilation', 'any']) AS outcome,
           unnest([death_time, vasopressor_time, ventilation_time,
                   least(death_time, vasopressor_time, ventilation_time)]) AS event_time
    FROM ({ELIGIBLE_LABELS}) JOIN ({TREE_SCORES}) USING (stay_id) LEFT JOIN treated USING (stay_id)
    WHERE model_name = 'boosted'),
leads AS (
    SELECT *, CASE WHEN prediction = 1 THEN (epoch_us(event_time) - epoch_us(prediction_start)) / 3.6e9 END AS ahead
    FROM worsenings WHERE event_time IS NOT NULL)
SELECT horizon_hours, outcome, already_treated, count(*) AS n_stays, count(ahead) AS n_warned,
       n_warned / n_stays AS recall, quantile_cont(ahead, 0.25) AS lead_q1_hours,
       quantile_cont(ahead, 0.5) AS lead_median_hours, quantile_cont(ahead, 0.75) AS lead_q3_hours
FROM leads GROUP BY horizon_hours, outcome, already_treated
"""

DETERIORATION_CURVES = f"""
WITH watched AS MATERIALIZED (
    SELECT {RISK_CATEGORY} AS risk_category, deteriorated_composite = 1 AS had_event,
           (epoch_us(CASE WHEN had_event THEN least(death_time, vasopressor_time, ventilation_time)
                          ELSE least(outtime, prediction_end) END) - epoch_us(prediction_start)) / 3.6e9 AS duration
    FROM ({HORIZON_LABELS}) JOIN ({TREE_SCORES}) USING (stay_id) WHERE horizon_hours = 48 AND model_name = 'boosted'),
steps AS (
    SELECT risk_category, moment, 1 - count(*) FILTER (had_event AND duration = moment) / count(*) AS spared
    FROM (SELECT DISTINCT risk_category, duration AS moment FROM watched WHERE had_event)
    JOIN watched USING (risk_category) WHERE duration >= moment GROUP BY risk_category, moment),
hourly AS (
    SELECT risk_category, follow_up_hour, count(*) FILTER (duration > follow_up_hour - 1) AS n_at_risk,
           count(*) FILTER (ceil(duration) = follow_up_hour AND had_event) AS n_events,
           count(*) FILTER (ceil(duration) = follow_up_hour AND NOT had_event) AS n_censored
    FROM (SELECT *, unnest(range(1, 49)) AS follow_up_hour FROM watched) GROUP BY risk_category, follow_up_hour)
SELECT hourly.*, 1 - coalesce(product(spared) FILTER (moment <= follow_up_hour), 1) AS cumulative_risk
FROM hourly LEFT JOIN steps ON steps.risk_category = hourly.risk_category GROUP BY ALL
"""

INPUT_DRIFT = f"""
WITH cells AS MATERIALIZED (
    SELECT feature, round(raw_value, 9) AS value,
           CASE WHEN intime >= TIMESTAMP '2024-01-01' THEN date_trunc('month', intime)::DATE END AS own_month
    FROM ({MODEL_INPUTS}) JOIN ({FIRST_STAY_COHORT}) USING (stay_id)),
baseline AS (
    SELECT feature, coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), []) AS sorted
    FROM cells WHERE own_month IS NULL GROUP BY feature),
binned AS (
    SELECT feature, own_month, unnest((SELECT list(DISTINCT own_month) FROM cells)) AS stay_month,
           CASE WHEN value IS NOT NULL THEN [sign(value - edge) FOR edge IN edges] END AS bin
    FROM cells JOIN (SELECT feature, [sorted[1 + (len(sorted) - 1) * k // 10] FOR k IN range(1, 10)] AS edges
                     FROM baseline) USING (feature)),
counted AS (
    SELECT feature, stay_month, bin, count(*) - count(own_month) AS usual, count(own_month) AS found
    FROM binned WHERE stay_month = coalesce(own_month, stay_month) GROUP BY feature, stay_month, bin),
shares AS (
    SELECT *, greatest(found / sum(found) OVER own, 1e-4) AS a, greatest(usual / sum(usual) OVER own, 1e-4) AS b
    FROM counted WINDOW own AS (PARTITION BY feature, stay_month))
SELECT feature, stay_month, sum(usual)::BIGINT AS n_baseline, sum(found)::BIGINT AS n_stays,
       sum(usual * (bin IS NULL)::INT) / n_baseline AS baseline_missing_rate,
       sum(found * (bin IS NULL)::INT) / n_stays AS missing_rate, sum((a - b) * ln(a / b)) AS stability_index
FROM shares GROUP BY feature, stay_month
"""

BACKTEST_SCORES = f"""
SELECT {MODEL_KEY_SQL}, round(s.probability, 12) AS probability, deteriorated_composite AS outcome
FROM (SELECT stay_id, 'linear' AS model_name, probability FROM ({LINEAR_SCORES})
      UNION ALL SELECT stay_id, model_name, probability FROM ({TREE_SCORES})) s
JOIN ({ELIGIBLE_LABELS}) USING (stay_id)
"""

STORED_MODEL_BACKTEST = f"""
SELECT {MODEL_KEY_SQL}, n_rows, positive_rate, {METRIC_COLUMNS_SQL}, lift FROM ({build_metrics_sql(BACKTEST_SCORES, MODEL_KEY_SQL)})
"""

TOP_RISK_LOOKUP = f"""
SELECT {MODEL_KEY_SQL}, stay_id, feature, risk_rank, probability, {RISK_CATEGORY} AS risk_category, raw_value, input_value
FROM (SELECT *, row_number() OVER (PARTITION BY {MODEL_KEY_SQL} ORDER BY probability DESC, stay_id) AS risk_rank
      FROM ({USABLE_SCORES}) WHERE stay_id IN (SELECT stay_id FROM ({FIRST_STAY_COHORT}))
      QUALIFY risk_rank <= 20)
JOIN ({MODEL_INPUTS}) USING (stay_id)
"""

LINEAR_ATTRIBUTIONS = f"""
WITH scaled AS MATERIALIZED ({SCALED_INPUTS})
SELECT stay_id, feature, scaled_value,
       coefficient * (scaled_value - avg(scaled_value) OVER (PARTITION BY feature)) AS attribution,
       (SELECT -0.2 + sum(coefficient * scaled_value) / count(DISTINCT stay_id) FROM scaled) AS base_value
FROM scaled
"""

# Compute Shapley values directly from the definition. Each leaf is a cooperative game over the features on
# its path, with coalitions encoded as bitmasks. A coalition's value is the leaf value times the cover fractions
# of the excluded features if the stay meets the split conditions of all included features, and zero otherwise.
TREE_ATTRIBUTIONS = f"""
WITH RECURSIVE inputs AS MATERIALIZED ({MODEL_INPUTS}), tree_nodes AS MATERIALIZED ({TREE_NODES}),
links AS MATERIALIZED (
    SELECT p.tree_id, p.node_id AS parent, p.child, p.feature, p.threshold, p.is_left, c.cover / p.cover AS share
    FROM (SELECT *, unnest([left_child, right_child]) AS child, unnest([true, false]) AS is_left FROM tree_nodes) p
    JOIN tree_nodes c ON c.tree_id = p.tree_id AND c.node_id = p.child),
leaves AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY tree_id, node_id) AS leaf, model_name, tree_id, node_id,
           leaf_value * weight AS worth, cover / sum(cover) OVER (PARTITION BY tree_id) AS reach
    FROM tree_nodes WHERE feature IS NULL),
ancestry(leaf, tree_id, child) AS (
    SELECT leaf, tree_id, node_id FROM leaves
    UNION ALL SELECT leaf, tree_id, parent FROM ancestry JOIN links USING (tree_id, child)),
players AS MATERIALIZED (
    SELECT leaf, feature, product(share) AS share, coalesce(max(threshold) FILTER (NOT is_left), '-inf') AS low,
           coalesce(min(threshold) FILTER (is_left), 'inf') AS high,
           1::BIGINT << (row_number() OVER (PARTITION BY leaf ORDER BY feature) - 1) AS own_bit,
           count(*) OVER (PARTITION BY leaf) AS n
    FROM ancestry JOIN links USING (tree_id, child) GROUP BY leaf, feature),
coalitions AS MATERIALIZED (
    SELECT leaf, own_bit, mask, mask & own_bit != 0 AS is_in,
           product(CASE WHEN mask & own_bit = 0 THEN share ELSE 1 END) OVER (PARTITION BY leaf, mask)
           * CASE WHEN is_in THEN 1 ELSE -1 END
           * gamma(bit_count(mask) - is_in::INT + 1) * gamma(n - bit_count(mask) + is_in::INT) / gamma(n + 1) AS part
    FROM (SELECT *, unnest(range(1::BIGINT << n)) AS mask FROM players)),
passes AS MATERIALIZED (
    SELECT stay_id, leaf,
           sum(CASE WHEN input_value > low AND input_value <= high THEN own_bit ELSE 0 END)::BIGINT AS passed
    FROM inputs JOIN players USING (feature) GROUP BY stay_id, leaf),
payoffs AS MATERIALIZED (
    SELECT leaf, passed, model_name, feature, worth * part AS payoff
    FROM (SELECT leaf, passed, own_bit, sum(part) AS part
          FROM (SELECT DISTINCT leaf, passed FROM passes) JOIN coalitions USING (leaf)
          WHERE mask & passed = mask GROUP BY leaf, passed, own_bit)
    JOIN players USING (leaf, own_bit) JOIN leaves USING (leaf))
SELECT model_name, stay_id, feature, input_value, attribution, base_value
FROM (SELECT model_name, stay_id, feature, sum(payoff) AS attribution
      FROM passes JOIN payoffs USING (leaf, passed) GROUP BY model_name, stay_id, feature)
JOIN inputs USING (stay_id, feature)
JOIN (SELECT model_name, sum(worth * reach) AS base_value FROM leaves GROUP BY model_name) USING (model_name)
"""

BOOSTED_ATTRIBUTIONS = (
    f"SELECT * FROM ({TREE_ATTRIBUTIONS}) WHERE model_name = 'boosted'"
)

NAMED_LINEAR_ATTRIBUTIONS = (
    f"SELECT 'linear' AS model_name, * FROM ({LINEAR_ATTRIBUTIONS})"
)

ATTRIBUTION_RANK = "row_number() OVER (PARTITION BY stay_id ORDER BY round(abs(attribution), 9) DESC, feature)"


def build_importance_sql(attributions_sql: str) -> str:
    """Build SQL that ranks each model's features by mean absolute attribution."""
    return f"""
SELECT model_name, feature, avg(abs(attribution)) AS mean_abs_shap,
       row_number() OVER (PARTITION BY model_name ORDER BY round(mean_abs_shap, 9) DESC, feature) AS importance_rank,
       importance_rank <= 15 AS is_top,
       CASE WHEN ends_with(feature, '_count') THEN 'measurement_frequency'
            WHEN ends_with(feature, '_missing') THEN 'missingness_indicator'
            ELSE 'clinical_or_static_value' END AS feature_type
FROM ({attributions_sql}) GROUP BY model_name, feature
"""


def build_waterfall_sql(attributions_sql: str, max_bars: int) -> str:
    """Build SQL for each stay's base value and up to ``max_bars`` waterfall bars, with a running total."""
    return f"""
WITH ranked AS MATERIALIZED (
    SELECT *, {ATTRIBUTION_RANK} AS place, count(*) OVER (PARTITION BY stay_id) AS width FROM ({attributions_sql}))
SELECT *, sum(contribution) OVER (PARTITION BY stay_id ORDER BY "position") AS running_total
FROM (SELECT stay_id, least(place, {max_bars}) AS "position",
             CASE WHEN width > {max_bars} AND place >= {max_bars} THEN '(other)' ELSE feature END AS feature,
             count(*) AS n_features, sum(attribution) AS contribution
      FROM ranked GROUP BY 1, 2, 3
      UNION ALL SELECT stay_id, 0, '(base)', 0, base_value FROM ranked WHERE place = 1)
"""


GLOBAL_IMPORTANCE = build_importance_sql(
    f"({NAMED_LINEAR_ATTRIBUTIONS}) UNION ALL BY NAME ({TREE_ATTRIBUTIONS})"
)

MONITORING_IMPORTANCE = f"""
SELECT feature, feature_type, mean_abs_shap, importance_rank FROM ({build_importance_sql(NAMED_LINEAR_ATTRIBUTIONS)})
WHERE feature_type != 'clinical_or_static_value' ORDER BY importance_rank LIMIT 10
"""

ATTRIBUTION_SUMMARY = f"""
WITH shares AS MATERIALIZED ({NAMED_LINEAR_ATTRIBUTIONS})
SELECT feature, stay_id, importance_rank, scaled_value, attribution
FROM shares JOIN ({build_importance_sql("FROM shares")}) USING (feature) WHERE importance_rank <= 20
"""

DEPENDENCE_TABLE = f"""
WITH shares AS MATERIALIZED ({BOOSTED_ATTRIBUTIONS}), importance AS MATERIALIZED ({build_importance_sql("FROM shares")}),
preferences AS (
    SELECT list_number, unnest(candidates) AS feature, generate_subscripts(candidates, 1) AS preference
    FROM (SELECT unnest({[list(candidates) for candidates in DEPENDENCE_PREFERENCES]}) AS candidates,
                 unnest(range({len(DEPENDENCE_PREFERENCES)})) + 1 AS list_number))
SELECT feature, stay_id, list_number, input_value, attribution, feature_type, importance_rank, mean_abs_shap
FROM (SELECT * FROM preferences JOIN importance USING (feature)
      QUALIFY row_number() OVER (PARTITION BY list_number ORDER BY preference) = 1)
JOIN shares USING (feature)
"""

FEATURE_LABELS = f"""
WITH endings AS (
    SELECT feature, regexp_extract(feature, '_(min|max|last|count|missing)$') AS ending FROM model_features),
worded AS (
    SELECT feature, left(feature, length(feature) - length(ending))
           || CASE ending WHEN '_min' THEN ' minimum' WHEN '_max' THEN ' maximum' WHEN '_last' THEN ' latest'
                          WHEN '_count' THEN ' measurement count' WHEN '_missing' THEN ' missingness indicator'
                          ELSE '' END AS ended,
           replace(replace(ended, 'first_careunit_', 'Care unit: '), 'admission_type_', 'Admission type: ') AS begun,
           trim(replace(begun, '_', ' ')) AS words
    FROM endings),
units AS (SELECT feature_name || unnest(['_mean', '_min', '_max', '_last']) AS feature, unit FROM signal_specs
          UNION ALL SELECT 'age', 'years'),
overrides(feature, wording) AS (VALUES {", ".join(map(repr, REPORT_LABELS.items()))})
SELECT feature, upper(words[1]) || lower(words[2:]) AS label, coalesce(wording, label) AS report_label,
       coalesce(unit, '') AS unit
FROM worded LEFT JOIN units USING (feature) LEFT JOIN overrides USING (feature)
"""

FEATURE_DICTIONARY = f"""
SELECT feature, label, report_label, count(stay_id) FILTER (raw_value IS NULL) AS n_missing
FROM ({FEATURE_LABELS}) LEFT JOIN ({MODEL_INPUTS}) USING (feature)
GROUP BY feature, label, report_label
"""

FEATURE_DISPLAY = f"""
SELECT stay_id, feature, label, unit,
       CASE WHEN shown IS NULL THEN 'Missing' ELSE
            CASE WHEN regexp_matches(feature, '_(count|missing)$') OR abs(shown) >= 100 THEN printf('%.0f', shown)
                 WHEN abs(shown) >= 10 THEN printf('%.1f', shown) ELSE printf('%.2f', shown) END
            || CASE WHEN unit = '' THEN '' ELSE ' ' || unit END
       END AS value_text
FROM (SELECT *, round(raw_value, 9) AS shown FROM ({MODEL_INPUTS})) JOIN ({FEATURE_LABELS}) USING (feature)
"""

LOCAL_CONTRIBUTIONS = f"""
SELECT stay_id, contribution_rank, feature, label, value_text, attribution,
       CASE WHEN round(attribution, 9) > 0 THEN 'Increases risk' ELSE 'Decreases risk' END AS direction
FROM (SELECT *, {ATTRIBUTION_RANK} AS contribution_rank FROM ({BOOSTED_ATTRIBUTIONS}) QUALIFY contribution_rank <= 12)
JOIN ({FEATURE_DISPLAY}) USING (stay_id, feature)
"""

RISK_DRIVERS = f"""
SELECT stay_id, CASE WHEN attribution > 0 THEN 'raises' ELSE 'lowers' END AS effect,
       row_number() OVER (PARTITION BY stay_id, effect ORDER BY contribution_rank) AS driver_rank,
       feature, contribution_rank, label, value_text, attribution
FROM ({LOCAL_CONTRIBUTIONS}) WHERE round(attribution, 9) != 0
QUALIFY driver_rank <= 5
"""

WATERFALL_TABLE = build_waterfall_sql(LINEAR_ATTRIBUTIONS, 10)

PATIENT_WATERFALLS = f"""
SELECT stay_id, "position", feature, label, n_features, contribution, running_total
FROM ({build_waterfall_sql(BOOSTED_ATTRIBUTIONS, 10)}) LEFT JOIN ({FEATURE_LABELS}) USING (feature)
"""

CASE_EXPLANATIONS = f"""
WITH picked AS MATERIALIZED (
    SELECT stay_id, probability, CASE prediction WHEN 1 THEN 'true_positive' ELSE 'false_negative' END AS case_type
    FROM ({TREE_SCORES}) JOIN ({PRIMARY_LABELS}) USING (stay_id)
    WHERE model_name = 'boosted' AND deteriorated_composite = 1
    QUALIFY row_number() OVER (PARTITION BY prediction
                               ORDER BY (1 - 2 * prediction) * round(probability, 12), stay_id) = 1)
SELECT case_type, "position", stay_id, probability, feature, report_label AS label, contribution, running_total
FROM ({build_waterfall_sql(BOOSTED_ATTRIBUTIONS, 9)}) JOIN picked USING (stay_id) LEFT JOIN ({FEATURE_LABELS}) USING (feature)
"""
