"""Extract outcome events and derive censoring-aware labels for each prediction horizon."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardcast.clinical import COMPOSITE_LABEL, MORTALITY_LABEL, OUTCOMES
from wardcast.functions.numeric import flag, safe_divide
from wardcast.functions.sql import array_literal, literal, summarize
from wardcast.functions.time import add_hours
from wardcast.operators.features import join_packed
from wardcast.operators.joins import skew_aware_join
from wardcast.settings import OutcomePatterns, Windows

TREATMENTS = ("vasopressor", "ventilation")
ANY_EVENT_EXPR = (
    f"coalesce({', '.join(f'{outcome}_time' for outcome in OUTCOMES)}) IS NOT NULL"
)


def filter_by_dictionary_label(
    events_df: DataFrame, dictionary_df: DataFrame, pattern: str
) -> DataFrame:
    """Keep the events whose dictionary label matches the regex ``pattern``, ignoring ASCII case.

    The regex is evaluated once per dictionary row rather than per event. ``itemid`` is unique in the dictionary.
    """
    item_ids_df = dictionary_df.where(
        f"label RLIKE {literal('(?i)' + pattern)}"
    ).selectExpr("itemid")
    return events_df.join(item_ids_df, "itemid")


def extract_treatment_events(
    inputevents_df: DataFrame,
    procedureevents_df: DataFrame,
    d_items_df: DataFrame,
    patterns: OutcomePatterns = OutcomePatterns(),
) -> DataFrame:
    """Return all vasopressor and ventilation starts as ``(stay_id, outcome, event_time)``."""

    def extract_starts(events_df: DataFrame, outcome: str, pattern: str) -> DataFrame:
        matched_df = filter_by_dictionary_label(
            events_df.where("stay_id IS NOT NULL"), d_items_df, pattern
        )
        return matched_df.selectExpr(
            "stay_id", f"'{outcome}' AS outcome", "starttime AS event_time"
        )

    vasopressor_df = extract_starts(inputevents_df, "vasopressor", patterns.vasopressor)
    return vasopressor_df.union(
        extract_starts(procedureevents_df, "ventilation", patterns.ventilation)
    )


def with_deathtime(cohort_df: DataFrame, admissions_df: DataFrame) -> DataFrame:
    """Add the ``deathtime`` of each stay's admission."""
    deaths_df = admissions_df.where("deathtime IS NOT NULL").selectExpr(
        "hadm_id", "deathtime"
    )
    return cohort_df.join(deaths_df, "hadm_id", "left")


def outcome_events(
    cohort_df: DataFrame, admissions_df: DataFrame, treatments_df: DataFrame
) -> DataFrame:
    """Return the deduplicated deaths and treatment starts of cohort stays at any time, with source row counts."""
    deaths_df = with_deathtime(cohort_df, admissions_df).where("deathtime IS NOT NULL")
    cohort_treatments_df = skew_aware_join(
        treatments_df, cohort_df.selectExpr("stay_id"), "stay_id"
    )
    events_df = cohort_treatments_df.unionByName(
        deaths_df.selectExpr("stay_id", "'death' AS outcome", "deathtime AS event_time")
    )
    return summarize(
        events_df, ["stay_id", "outcome", "event_time"], "count(*) AS n_source_rows"
    )


def find_first_treatments(
    treatments_df: DataFrame, cohort_df: DataFrame, windows: Windows
) -> DataFrame:
    """Find each stay's first start of each treatment after the observation window and within the stay.

    All prediction windows start at the same time, so one pass over the longest horizon covers them all.
    """
    max_end_expr = add_hours(
        "intime", windows.observation_hours + max(windows.horizons)
    )
    bounds_df = cohort_df.selectExpr(
        "stay_id",
        f"{add_hours('intime', windows.observation_hours)} AS opens",
        f"least({max_end_expr}, outtime) AS closes",
    )
    in_window_df = skew_aware_join(treatments_df, bounds_df, "stay_id").where(
        "event_time > opens AND event_time <= closes"
    )
    first_time_exprs = (
        f"min(IF(outcome = '{name}', event_time, NULL)) AS first_{name}"
        for name in TREATMENTS
    )
    return summarize(in_window_df, ["stay_id"], *first_time_exprs)


def expand_horizons(stays_df: DataFrame, windows: Windows) -> DataFrame:
    """Return one row per stay and horizon, with ``prediction_start`` and ``prediction_end``."""
    start_expr = add_hours("intime", windows.observation_hours)
    return stays_df.selectExpr(
        "*", f"explode({array_literal(windows.horizons, 'bigint')}) AS horizon_hours"
    ).selectExpr(
        "*",
        f"{start_expr} AS prediction_start",
        f"{add_hours(start_expr, 'horizon_hours')} AS prediction_end",
    )


def label_stays(stays_df: DataFrame, windows: Windows) -> DataFrame:
    """Build the label table from stays that have ``deathtime`` and the columns of ``find_first_treatments``.

    A stay is ``eligible`` if its label is known: it had an event, or remained in the unit until the end
    of the prediction window. Other stays are censored and must not be used as negatives in training.
    """
    time_cols = {"death": "deathtime", **{name: f"first_{name}" for name in TREATMENTS}}
    event_times_df = expand_horizons(stays_df, windows).selectExpr(
        "subject_id",
        "stay_id",
        "intime",
        "outtime",
        "horizon_hours",
        "prediction_start",
        "prediction_end",
        *(
            f"IF({time_col} > prediction_start AND {time_col} <= prediction_end, {time_col}, NULL) AS {outcome}_time"
            for outcome, time_col in time_cols.items()
        ),
    )
    return event_times_df.selectExpr(
        "*",
        *(
            f"{flag(f'{outcome}_time IS NOT NULL')} AS {outcome}_event"
            for outcome in OUTCOMES
        ),
        f"{flag(ANY_EVENT_EXPR)} AS {COMPOSITE_LABEL}",
        f"{flag(f'{ANY_EVENT_EXPR} OR outtime >= prediction_end')} AS eligible",
    )


def build_horizon_labels(
    cohort_df: DataFrame,
    admissions_df: DataFrame,
    treatments_df: DataFrame,
    windows: Windows,
) -> DataFrame:
    """Build one label row per cohort stay and horizon, including censored stays."""
    first_treatments_df = find_first_treatments(treatments_df, cohort_df, windows)
    return label_stays(
        with_deathtime(cohort_df, admissions_df).join(
            first_treatments_df, "stay_id", "left"
        ),
        windows,
    )


def select_eligible_labels(labels_df: DataFrame, horizon: int) -> DataFrame:
    """Return the patient id and both targets for the stays whose label is known at ``horizon``."""
    eligible_df = labels_df.where(f"horizon_hours = {horizon} AND eligible = 1")
    return eligible_df.selectExpr(
        "stay_id", "subject_id", f"death_event AS {MORTALITY_LABEL}", COMPOSITE_LABEL
    )


def build_training_set(matrix_df: DataFrame, eligible_df: DataFrame) -> DataFrame:
    """Inner join the feature matrix to ``eligible_df`` on ``stay_id``."""
    return join_packed(matrix_df.drop("subject_id"), eligible_df)


def summarize_labels(labels_df: DataFrame) -> DataFrame:
    """Summarize each horizon: cohort size, censoring, and outcome counts and prevalence among eligible stays."""
    counts_df = summarize(
        labels_df,
        ["horizon_hours"],
        "count(*) AS cohort_n",
        "count_if(eligible = 1) AS eligible_n",
        "count_if(eligible != 1) AS excluded_n",
        f"count_if(eligible = 1 AND {COMPOSITE_LABEL} = 1) AS positive_n",
        *(
            f"count_if(eligible = 1 AND {outcome}_event = 1) AS {outcome}_n"
            for outcome in OUTCOMES
        ),
    )
    return counts_df.selectExpr(
        "*",
        f"{safe_divide('positive_n', 'eligible_n')} AS positive_rate",
        f"{safe_divide('death_n', 'eligible_n')} AS death_rate",
    )


def count_eligibility_patterns(
    labels_df: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Count stays by their sequence of 'positive', 'negative' and 'censored' statuses across horizons."""
    status_cols = [f"status_{horizon}" for horizon in horizons]
    status_index_expr = f"IF({COMPOSITE_LABEL} = 1, 2, CAST(eligible AS INT))"
    status_exprs = (
        f"array('censored', 'negative', 'positive')[max(IF(horizon_hours = {horizon}, {status_index_expr}, NULL))] AS {column}"
        for horizon, column in zip(horizons, status_cols)
    )
    patterns_df = summarize(
        summarize(labels_df, ["stay_id"], *status_exprs),
        status_cols,
        "count(*) AS n_stays",
    )
    return patterns_df.selectExpr("*", "n_stays / sum(n_stays) OVER () AS cohort_share")
