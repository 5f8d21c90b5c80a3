"""Leakage and data-quality checks.

Each ``audit_`` function returns its findings with a ``status`` of 'PASS' or 'FAIL' and raises only
if a required column is missing. The ``require_`` functions raise on failure and are intended for use in jobs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StructField

from wardcast import clinical
from wardcast.clinical import COMPOSITE_LABEL, OUTCOMES
from wardcast.errors import CardinalityError, LeakageError
from wardcast.functions.sql import array_literal, rename_by_position, literal, summarize
from wardcast.functions.time import hours_between
from wardcast.operators.features import feature_of
from wardcast.operators.joins import join_unsorted
from wardcast.operators.labels import ANY_EVENT_EXPR
from wardcast.sources.schemas import require_columns
from wardcast.sources.scratch import materialize

TOLERANCE_HOURS = 1e-9
SAMPLE_ROWS = 10
EVENT_TIME_COLUMNS = tuple(f"{outcome}_time" for outcome in OUTCOMES)


def _with_status(findings: DataFrame, pass_condition: str) -> DataFrame:
    return findings.selectExpr("*", f"IF({pass_condition}, 'PASS', 'FAIL') AS status")


def sample_violations(
    violations: DataFrame, order_by: Sequence[str], n: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the first ``n`` violations sorted by ``order_by``, with a 1-based ``position`` column."""
    sample = violations.orderBy(*order_by).limit(n)
    return sample.selectExpr(
        f"CAST(row_number() OVER (ORDER BY {', '.join(order_by)}) AS BIGINT) AS position",
        "*",
    )


def collect_violation_sample(violations: DataFrame) -> list[dict]:
    """Collect a deterministic sample of up to ten violations for a log or error message."""
    return [
        row.asDict()
        for row in violations.orderBy(*violations.columns).take(SAMPLE_ROWS)
    ]


def _get_stay_start_times(cohort: DataFrame, key: str) -> DataFrame:
    require_columns(cohort.columns, (key, "intime"), "the cohort")
    return summarize(
        cohort,
        [key],
        "min(intime) AS intime",
        "min(intime) < max(intime) AS is_ambiguous",
    )


def check_reading_times(
    readings: DataFrame,
    cohort: DataFrame,
    key: str,
    window_hours: int,
    slack: float = TOLERANCE_HOURS,
) -> DataFrame:
    """Return each reading with its stay's ``intime``, its ``offset_hours`` and a ``fault`` (null if valid).

    The faults are 'unmapped' (no matching cohort stay), 'ambiguous' (multiple start times), 'before' and 'after'.
    """
    require_columns(readings.columns, (key, "charttime"), "the extract")
    # Spark detects skew by size in bytes. A hot key's timestamps compress so well that they would stay in one task.
    joined_df = join_unsorted(
        readings.select(key, "charttime"),
        materialize(_get_stay_start_times(cohort, key)),
        [key],
        "left",
    )
    return _with_offset_and_fault(joined_df, window_hours, slack)


def check_boundary_reading_times(
    readings: DataFrame,
    cohort: DataFrame,
    key: str,
    window_hours: int,
    slack: float = TOLERANCE_HOURS,
) -> DataFrame:
    """Like ``check_reading_times``, but only for each key's earliest and latest chart time.

    If these pass, all readings do. With at most two rows per key, the join has no hot keys.
    """
    require_columns(readings.columns, (key, "charttime"), "the extract")
    time_bounds = summarize(
        readings, [key], "array_distinct(array(min(charttime), max(charttime))) AS ends"
    )
    boundary_times = time_bounds.selectExpr(key, "explode_outer(ends) AS charttime")
    return _with_offset_and_fault(
        boundary_times.join(_get_stay_start_times(cohort, key), key, "left"),
        window_hours,
        slack,
    )


def _with_offset_and_fault(
    joined_df: DataFrame, window_hours: int, slack: float
) -> DataFrame:
    offset_expr = f"IF(is_ambiguous, NULL, {hours_between('intime', 'charttime')}) AS offset_hours"
    with_offset = joined_df.selectExpr("*", offset_expr)
    return with_offset.selectExpr(
        "* EXCEPT (is_ambiguous)",
        f"""CASE
            WHEN intime IS NULL THEN 'unmapped'
            WHEN is_ambiguous THEN 'ambiguous'
            WHEN offset_hours < {literal(-slack)} THEN 'before'
            WHEN offset_hours > {literal(window_hours + slack)} THEN 'after' END AS fault""",
    )


def audit_reading_window(checked_readings: DataFrame) -> DataFrame:
    """Count the faults found by ``check_reading_times``. An empty extract also fails."""
    findings = checked_readings.selectExpr(
        "count(*) AS n_rows",
        *(
            f"count_if(fault = '{fault}') AS n_{fault}"
            for fault in ("unmapped", "ambiguous", "before", "after")
        ),
        "min(offset_hours) AS min_offset_hours",
        "max(offset_hours) AS max_offset_hours",
    )
    return _with_status(
        findings, "n_rows > 0 AND n_unmapped + n_ambiguous + n_before + n_after = 0"
    )


def sample_reading_violations(checked_readings: DataFrame, key: str) -> DataFrame:
    """Return the first ten out-of-window readings, each with the total violation count."""
    violations = checked_readings.where("fault IN ('before', 'after')").selectExpr(
        f"{key} AS key_id", "charttime", "intime"
    )
    sample = sample_violations(violations, ["key_id", "charttime"])
    sample_with_count = sample.unionByName(
        violations.selectExpr("count(*) AS n"), allowMissingColumns=True
    )
    return sample_with_count.selectExpr(
        "* EXCEPT (n)", "max(n) OVER () AS n_violations"
    ).where("position IS NOT NULL")


def require_reading_window(
    readings: DataFrame, cohort: DataFrame, window_hours: int
) -> None:
    """Raise if a reading has no matching cohort stay or falls outside its stay's first ``window_hours``."""
    checked_readings = check_boundary_reading_times(
        readings, cohort, "stay_id", window_hours, slack=0.0
    )
    if violations := collect_violation_sample(
        checked_readings.where("fault IS NOT NULL")
    ):
        raise LeakageError(
            f"readings lie outside the cohort or its first {window_hours} hours, such as {violations}"
        )


def is_outcome_like(column: str) -> bool:
    """Return whether a column's name suggests target leakage, i.e. a value known only after the outcome."""
    return column in clinical.OUTCOME_LIKE_NAMES or any(
        substring in column.lower() for substring in clinical.OUTCOME_LIKE_SUBSTRINGS
    )


def is_non_numeric(field: StructField) -> bool:
    """Return whether a field is a non-ID column that is neither numeric nor boolean, so no model can use it."""
    return field.name not in clinical.ID_COLUMNS and not isinstance(
        field.dataType, NumericType | BooleanType
    )


def audit_feature_columns(features: DataFrame) -> DataFrame:
    """Validate each column's name and type. ``n_present`` is the number of stays that a leak would affect."""
    renamed_df, columns = rename_by_position(features, features.columns)
    non_null_counts = renamed_df.selectExpr(
        f"array({', '.join(f'count({column})' for column in columns)}) AS counts"
    )
    findings = non_null_counts.selectExpr(
        "counts",
        f"posexplode({array_literal(map(feature_of, features.columns), 'string')}) AS (_at, column_name)",
    ).selectExpr(
        "column_name",
        f"{array_literal(map(is_outcome_like, features.columns), 'boolean')}[_at] AS outcome_like",
        f"{array_literal(map(is_non_numeric, features.schema), 'boolean')}[_at] AS non_numeric",
        "counts[_at] AS n_present",
    )
    return _with_status(findings, "NOT (outcome_like OR non_numeric)").selectExpr(
        "* EXCEPT (n_present)", "n_present"
    )


def find_label_columns(features: DataFrame) -> list[str]:
    """Return the label columns present in a feature table."""
    return [column for column in features.columns if column in clinical.LABEL_COLUMNS]


def audit_label_separation(
    features: DataFrame, labels: DataFrame, horizon: int
) -> DataFrame:
    """Check that the features contain no label columns and share stays with the labels eligible at ``horizon``."""
    required_columns = (
        "stay_id",
        "horizon_hours",
        "eligible",
        "death_event",
        COMPOSITE_LABEL,
    )
    missing_columns = [
        column for column in required_columns if column not in labels.columns
    ]
    eligible_labels = labels.selectExpr(
        "*", *(f"CAST(NULL AS BIGINT) AS {column}" for column in missing_columns)
    ).where(f"horizon_hours = {horizon} AND eligible = 1")
    combined_df = features.selectExpr("stay_id", "1 AS feature_row").unionByName(
        eligible_labels.selectExpr(
            "stay_id", "1 AS label_row", COMPOSITE_LABEL, "death_event"
        ),
        allowMissingColumns=True,
    )
    per_stay = summarize(
        combined_df,
        ["stay_id"],
        "count(feature_row) AS feature_rows",
        "count(label_row) AS label_rows",
        f"sum({COMPOSITE_LABEL}) AS positives",
        "sum(death_event) AS deaths",
    )
    findings = per_stay.selectExpr(
        f"{literal(len(find_label_columns(features)))} AS n_label_columns",
        "coalesce(sum(feature_rows), 0) AS n_feature_rows",
        "coalesce(sum(label_rows), 0) AS n_eligible",
        "coalesce(sum(IF(feature_rows > 0, label_rows, 0)), 0) AS n_both",
        "try_divide(sum(positives), sum(label_rows)) AS positive_rate",
        "try_divide(sum(deaths), sum(label_rows)) AS death_rate",
    )
    return _with_status(
        findings, "false" if missing_columns else "n_label_columns = 0 AND n_both > 0"
    )


def count_rows_per_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each key with its row count, ``n_rows``, and ``is_complete``, which is true if no key column is null."""
    not_null_expr = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return summarize(df, key_columns, "count(*) AS n_rows").selectExpr(
        "*", f"{not_null_expr} AS is_complete"
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, ignoring keys that contain nulls."""
    return (
        count_rows_per_key(df, key_columns)
        .where("is_complete AND n_rows > 1")
        .drop("is_complete")
    )


def audit_unique_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Check that the key is unique. Rows with a null key column are counted but excluded from the check."""
    findings = count_rows_per_key(df, key_columns).selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "coalesce(sum(IF(is_complete, 0, n_rows)), 0) AS n_null_rows",
        "count_if(is_complete) AS n_keys",
        "count_if(is_complete AND n_rows > 1) AS n_repeated_keys",
        "coalesce(max(IF(is_complete, n_rows, 0)), 0) AS max_rows_per_key",
    )
    return _with_status(findings, "n_repeated_keys = 0")


def require_one_to_one(
    features: DataFrame, labels: DataFrame, horizons: Sequence[int], complete: bool
) -> None:
    """Raise if a stay is duplicated in the features or in any horizon's labels.

    If ``complete`` is true, also raise if a stay is present in only some of them.
    """
    combined_df = labels.selectExpr("stay_id", "horizon_hours").union(
        features.selectExpr("stay_id", "0L")
    )
    horizon_by_alias = {
        "feature_rows": 0,
        **{f"label_rows_{horizon}": horizon for horizon in horizons},
    }
    per_stay = summarize(
        combined_df,
        ["stay_id"],
        *(
            f"count_if(horizon_hours = {h}) AS {alias}"
            for alias, h in horizon_by_alias.items()
        ),
    )
    invalid_stays = per_stay.where(
        " OR ".join(
            f"{alias} {'!=' if complete else '>'} 1" for alias in horizon_by_alias
        )
    )
    if violations := collect_violation_sample(invalid_stays):
        raise CardinalityError(
            f"features and labels do not match one to one on stay_id, such as {violations}"
        )


def audit_constant(
    features: DataFrame, column: str = clinical.PLACEHOLDER_FEATURE
) -> DataFrame:
    """Check that a feature without reliable timestamps is either absent, or present and always 0."""
    if column not in features.columns:
        null_exprs = (
            f"CAST(NULL AS BIGINT) AS {name}"
            for name in ("n_present", "n_nonzero", "max_value")
        )
        return _with_status(
            features.sparkSession.range(0, 1, numPartitions=1).selectExpr(*null_exprs),
            "true",
        )
    findings = features.selectExpr(
        f"count({column}) AS n_present",
        f"count_if({column} != 0) AS n_nonzero",
        f"max({column}) AS max_value",
    )
    return _with_status(findings, "n_present > 0 AND n_nonzero = 0")


def _check_event_times(labels: DataFrame) -> DataFrame:
    base_columns = ("stay_id", "horizon_hours", "prediction_start", "prediction_end")
    require_columns(
        labels.columns, base_columns + EVENT_TIME_COLUMNS, "the label table"
    )
    stack_args = ", ".join(f"'{outcome}', {outcome}_time" for outcome in OUTCOMES)
    return labels.selectExpr(
        *base_columns, f"stack({len(OUTCOMES)}, {stack_args}) AS (outcome, event_time)"
    ).selectExpr(
        "*",
        "event_time <= prediction_start AS is_early",
        "event_time > prediction_end AS is_late",
    )


def audit_label_window(labels: DataFrame) -> DataFrame:
    """Count the event times outside their prediction window, per horizon and outcome."""
    findings = summarize(
        _check_event_times(labels),
        ["horizon_hours", "outcome"],
        "count(event_time) AS n_present",
        "count_if(is_early) AS n_early",
        "count_if(is_late) AS n_late",
    )
    return _with_status(findings, "n_early + n_late = 0")


def sample_label_window_violations(
    labels: DataFrame, n: int = SAMPLE_ROWS
) -> DataFrame:
    """Return up to ``n`` out-of-window event times per outcome. Each task shuffles only its local top ``n``."""
    violations = (
        _check_event_times(labels)
        .where("is_early OR is_late")
        .drop("is_early", "is_late")
    )
    position_expr = "row_number() OVER (PARTITION BY outcome ORDER BY stay_id, horizon_hours) AS position"
    return violations.selectExpr(position_expr, "*").where(f"position <= {n}")


def require_label_window(labels: DataFrame) -> None:
    """Raise if an event time falls outside its prediction window."""
    if violations := collect_violation_sample(
        _check_event_times(labels).where("is_early OR is_late")
    ):
        raise LeakageError(
            f"event times lie outside their prediction window, such as {violations}"
        )


def _flag_composite_mismatches(labels: DataFrame) -> DataFrame:
    required_columns = (
        "stay_id",
        "horizon_hours",
        "eligible",
        COMPOSITE_LABEL,
        *EVENT_TIME_COLUMNS,
    )
    require_columns(labels.columns, required_columns, "the label table")
    return labels.selectExpr(
        *required_columns,
        f"eligible = 1 AND NOT {COMPOSITE_LABEL} <=> IF({ANY_EVENT_EXPR}, 1, 0) AS is_mismatch",
    )


def audit_composite(labels: DataFrame) -> DataFrame:
    """Count the eligible rows whose composite label is inconsistent with their event times, per horizon."""
    findings = summarize(
        _flag_composite_mismatches(labels),
        ["horizon_hours"],
        "count_if(eligible = 1) AS n_eligible",
        "count_if(is_mismatch) AS n_mismatch",
    )
    return _with_status(findings, "n_mismatch = 0")


def find_composite_mismatches(labels: DataFrame) -> DataFrame:
    """Return the eligible rows whose composite label is inconsistent with their event times."""
    return _flag_composite_mismatches(labels).where("is_mismatch").drop("is_mismatch")


def find_split_overlap(
    split_df: DataFrame, entity_column: str = "subject_id", by: Sequence[str] = ()
) -> DataFrame:
    """Return the patients with stays in both the train and test sets. Any returned row indicates leakage."""
    count_exprs = (
        f"count_if(split = '{split_name}') AS {split_name}_stays"
        for split_name in ("train", "test")
    )
    per_entity = summarize(
        split_df.where(f"{entity_column} IS NOT NULL"),
        [*by, entity_column],
        *count_exprs,
    )
    return per_entity.where("train_stays > 0 AND test_stays > 0")


def require_disjoint_patients(split_df: DataFrame, by: Sequence[str] = ()) -> None:
    """Raise if a patient is in both the train and test sets."""
    if violations := collect_violation_sample(find_split_overlap(split_df, by=by)):
        raise LeakageError(f"patients are in both train and test, such as {violations}")
