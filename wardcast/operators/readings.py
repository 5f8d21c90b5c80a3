"""Filter raw bedside and laboratory events to the observation window and aggregate them per stay."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardcast.functions.numeric import clamp, has_value, double_to_sortable_long
from wardcast.functions.sql import array_literal, map_lookup, literal_list, summarize
from wardcast.functions.time import EPOCH, hours_between, micros_between, add_hours
from wardcast.operators.joins import skew_aware_join, join_unsorted
from wardcast.sources.tables import collect_bounded

MAX_SIGNALS = 1_000
READING_COLUMNS = ("itemid", "charttime", "valuenum", "feature_name")
SIGNAL_KEY = ("stay_id", "feature_name")

# Output schema of ``signal_totals``, and the aggregate expressions that merge partial totals.
TOTALS_SCHEMA = {
    "stay_id": "bigint",
    "feature_name": "string",
    "value_sum": "double",
    "value_min": "double",
    "value_max": "double",
    "value_count": "bigint",
    "latest": "struct<charttime:timestamp_ntz,valuenum:double>",
}
TOTALS_MERGE_EXPRS = (
    "sum(value_sum) AS value_sum",
    "min(value_min) AS value_min",
    "max(value_max) AS value_max",
    "sum(value_count) AS value_count",
    "max(latest) AS latest",
)


class Signal(NamedTuple):
    """A measured quantity with its item ID, source table and inclusive plausible range."""

    itemid: int
    linksto: str
    feature_name: str
    low: float
    high: float
    unit: str


def load_signals(signal_specs: DataFrame) -> tuple[Signal, ...]:
    """Collect the signal specs to the driver, so that item ID filters can be pushed down to the file scan."""
    rows = collect_bounded(signal_specs, MAX_SIGNALS, "signals")
    return tuple(
        sorted(
            (Signal(**row.asDict()) for row in rows),
            key=lambda signal: signal.feature_name,
        )
    )


def get_signal_names(signals: Sequence[Signal]) -> list[str]:
    """Return the distinct feature names. Several item IDs may map to the same name."""
    return list(dict.fromkeys(signal.feature_name for signal in signals))


def _signal_names_by_itemid(
    signals: Sequence[Signal], table_name: str
) -> dict[int, str]:
    return {
        signal.itemid: signal.feature_name
        for signal in signals
        if signal.linksto == table_name
    }


def _plausible_range_exprs(signals: Sequence[Signal]) -> tuple[str, str]:
    """Return lower and upper bound expressions for a row's ``itemid``. Items without a range are unbounded."""
    low = map_lookup(
        "itemid",
        {signal.itemid: float(signal.low) for signal in signals},
        "double('-inf')",
    )
    high = map_lookup(
        "itemid",
        {signal.itemid: float(signal.high) for signal in signals},
        "double('inf')",
    )
    return low, high


def select_signals(readings_df: DataFrame, itemids: Collection[int]) -> DataFrame:
    """Keep the readings that match one of the ``itemids`` and have a value."""
    return readings_df.where(
        f"itemid IN ({literal_list(itemids)}) AND {has_value('valuenum')}"
        if itemids
        else "false"
    )


def _get_observation_windows(cohort_df: DataFrame, key: str, hours: int) -> DataFrame:
    return cohort_df.selectExpr(
        *dict.fromkeys((key, "stay_id")),
        "intime",
        f"{add_hours('intime', hours)} AS cutoff",
    )


def join_observation_window(
    readings_df: DataFrame, cohort_df: DataFrame, key: str, hours: int
) -> DataFrame:
    """Join readings to cohort stays on ``key`` and keep those within the first ``hours``, bounds inclusive.

    Adds ``intime``, ``offset_hours`` and ``stay_id``, which assigns admission-keyed readings to their stay.
    Keys other than ``stay_id`` can be shared by several stays, so the date is added to the join key to limit
    fan-out. A reading then matches only the stays observed that day, not every stay of its admission.
    """
    windows_df = _get_observation_windows(cohort_df, key, hours)
    join_keys = [key]
    if key != "stay_id":
        readings_df = readings_df.selectExpr("*", "unix_date(date(charttime)) AS _day")
        windows_df = windows_df.selectExpr(
            "*",
            "explode(sequence(unix_date(date(intime)), unix_date(date(cutoff)))) AS _day",
        )
        join_keys.append("_day")
    return (
        join_unsorted(readings_df, windows_df, join_keys)
        .where("charttime >= intime AND charttime <= cutoff")
        .selectExpr("*", f"{hours_between('intime', 'charttime')} AS offset_hours")
        .drop("cutoff", "_day")
    )


def early_readings(
    rows: DataFrame,
    table_name: str,
    cohort_df: DataFrame,
    signals: Sequence[Signal],
    hours: int,
) -> DataFrame:
    """Return the 'chartevents' or 'labevents' signal readings from the first ``hours``, with their ``feature_name``.

    Readings are filtered before the join and names are added after it, to keep strings out of the shuffle.
    """
    names_by_itemid = _signal_names_by_itemid(signals, table_name)
    key = "hadm_id" if table_name == "labevents" else "stay_id"
    filtered_df = select_signals(rows, names_by_itemid).where(
        f"{key} IS NOT NULL AND charttime IS NOT NULL"
    )
    return join_observation_window(filtered_df, cohort_df, key, hours).selectExpr(
        "*", f"{map_lookup('itemid', names_by_itemid)} AS feature_name"
    )


def window_vitals(
    chartevents: DataFrame, cohort_df: DataFrame, signals: Sequence[Signal], hours: int
) -> DataFrame:
    """Return the bedside readings from the first ``hours`` of each cohort stay, without deduplicating them."""
    windowed_df = early_readings(chartevents, "chartevents", cohort_df, signals, hours)
    return windowed_df.selectExpr("stay_id", *READING_COLUMNS, "offset_hours")


def window_labs(
    labevents: DataFrame, cohort_df: DataFrame, signals: Sequence[Signal], hours: int
) -> DataFrame:
    """Return the laboratory results from the first ``hours`` of each cohort stay, joined on admission."""
    windowed_df = early_readings(labevents, "labevents", cohort_df, signals, hours)
    return windowed_df.selectExpr(
        "labevent_id", "stay_id", "hadm_id", *READING_COLUMNS, "offset_hours"
    )


def union_readings(vitals: DataFrame, labs: DataFrame, *also: str) -> DataFrame:
    """Union vitals and labs on the standard reading columns plus any extra columns in ``also``."""
    columns = ("stay_id", *READING_COLUMNS, *also)
    return vitals.select(*columns).union(labs.select(*columns))


def drop_implausible(readings_df: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """Drop readings outside their signal's plausible range. They are data errors, so they are not clipped."""
    low, high = _plausible_range_exprs(signals)
    return readings_df.where(
        f"NOT {has_value('valuenum')} OR (valuenum >= {low} AND valuenum <= {high})"
    )


def count_implausible(readings_df: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """Count the readings that ``drop_implausible`` removes and the stays affected, for each signal that has any."""
    low, high = _plausible_range_exprs(signals)
    is_low = f"valuenum < {low}"
    is_high = f"valuenum > {high}"
    # Null out the stay ID of plausible readings, so they pre-aggregate to one row per signal before the shuffle.
    flagged_df = readings_df.selectExpr(
        "*", f"IF({is_low} OR {is_high}, stay_id, NULL) AS affected_stay"
    )
    count_exprs = (
        "count(*) AS n",
        f"count_if({is_low}) AS below",
        f"count_if({is_high}) AS above",
    )
    per_stay_df = summarize(flagged_df, ["feature_name", "affected_stay"], *count_exprs)
    return summarize(
        per_stay_df,
        ["feature_name"],
        "sum(n) AS n_readings",
        "sum(below) AS n_below",
        "sum(above) AS n_above",
        "sum(below + above) AS n_dropped",
        "count_if(below + above > 0) AS n_stays_affected",
    ).where("n_dropped > 0")


def aggregate_reading_totals(readings_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the sum, minimum, maximum, count and ``latest`` reading per group. All readings must have a value.

    ``latest`` is the reading with the highest chart time, with ties broken by the largest value. Time and value are
    packed into one 128-bit sort key, because a struct is not fixed-width and would force a sort-based aggregation.
    """
    recency_expr = f"CAST({micros_between(EPOCH, 'charttime')} AS DECIMAL(18)) * {2**64} + {double_to_sortable_long('valuenum')}"
    return summarize(
        readings_df.selectExpr("*", f"{recency_expr} AS _recency"),
        by,
        *(
            f"{agg_fn}(valuenum) AS value_{agg_fn}"
            for agg_fn in ("sum", "min", "max", "count")
        ),
        "named_struct('charttime', max(charttime), 'valuenum', max_by(valuenum, _recency)) AS latest",
    )


def signal_totals(readings_df: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """Aggregate plausible readings into totals per stay and signal that can be merged incrementally.

    All totals support partial aggregation, so a stay with millions of readings shuffles few rows. Signals
    are grouped by integer index and mapped to names afterwards, to keep strings out of the shuffle.
    """
    names = get_signal_names(signals)
    index_expr = map_lookup(
        "itemid",
        {signal.itemid: names.index(signal.feature_name) for signal in signals},
        "bigint(NULL)",
    )
    indexed_df = drop_implausible(
        readings_df.where(has_value("valuenum")), signals
    ).selectExpr("*", f"{index_expr} AS signal")
    return aggregate_reading_totals(indexed_df, ["stay_id", "signal"]).selectExpr(
        "stay_id",
        f"{array_literal(names, 'string')}[signal] AS feature_name",
        "* EXCEPT (stay_id, signal)",
    )


def stats_from_totals(totals_df: DataFrame, *also: str) -> DataFrame:
    """Derive mean, minimum, maximum, count and latest value from ``signal_totals``, keeping the columns in ``also``."""
    return totals_df.selectExpr(
        *SIGNAL_KEY,
        f"{clamp('value_sum / value_count', 'value_min', 'value_max')} AS value_mean",
        "value_min",
        "value_max",
        "value_count",
        "latest.valuenum AS value_last",
        *also,
    )


def signal_stats(readings_df: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """Compute the mean, minimum, maximum, count and latest value of the plausible readings per stay and signal."""
    return stats_from_totals(signal_totals(readings_df, signals))


def profile_extract(extract_df: DataFrame) -> DataFrame:
    """Return one row with the extract's row count, distinct stay count and ``offset_hours`` range, if it has one."""
    offset_expr = (
        "offset_hours"
        if "offset_hours" in extract_df.columns
        else "CAST(NULL AS DOUBLE)"
    )
    return extract_df.selectExpr(
        "count(*) AS n_rows",
        "count(DISTINCT stay_id) AS n_stays",
        f"min({offset_expr}) AS min_offset_hours",
        f"max({offset_expr}) AS max_offset_hours",
    )


def triage(
    chartevents: DataFrame, cohort_df: DataFrame, signals: Sequence[Signal], hours: int
) -> DataFrame:
    """Validate each chart event and add a ``verdict``: the first rejection reason that applies, or 'accepted'.

    Only rows with a known signal and a value are joined to the cohort.
    """
    low, high = _plausible_range_exprs(signals)
    mapped_df = chartevents.selectExpr(
        "*",
        f"{map_lookup('itemid', _signal_names_by_itemid(signals, 'chartevents'))} AS signal",
    )
    needs_join = f"signal IS NOT NULL AND {has_value('valuenum')}"
    joined_df = skew_aware_join(
        mapped_df.where(needs_join),
        _get_observation_windows(cohort_df, "stay_id", hours),
        "stay_id",
        "left",
    )
    return joined_df.unionByName(
        mapped_df.where(f"NOT ({needs_join})"), allowMissingColumns=True
    ).selectExpr(
        *chartevents.columns,
        "coalesce(signal, '(other)') AS feature_name",
        f"""CASE
            WHEN signal IS NULL THEN 'other_item'
            WHEN NOT {has_value("valuenum")} THEN 'no_value'
            WHEN intime IS NULL THEN 'outside_cohort'
            WHEN charttime < intime OR charttime > cutoff THEN 'outside_window'
            WHEN valuenum < {low} OR valuenum > {high} THEN 'implausible'
            ELSE 'accepted' END AS verdict""",
    )
