"""Signal trends within the observation window, and hourly point-in-time aggregates of readings."""

import math

from pyspark.sql import DataFrame

from wardcast.functions.sql import summarize
from wardcast.functions.time import hours_between
from wardcast.operators.readings import (
    TOTALS_MERGE_EXPRS,
    SIGNAL_KEY,
    aggregate_reading_totals,
)
from wardcast.session import get_shuffle_partitions

AS_OF_COLUMN = "as_of_hour"

# Approximate maximum rows per partition after exploding totals by hour, small enough for a task to sort in memory.
EXPLODED_ROWS_PER_PARTITION = 2_000_000


def compute_signal_trends(readings_df: DataFrame, hours: int) -> DataFrame:
    """Compute sample standard deviation, least-squares slope per hour and measurement density per stay and signal.

    ``completeness`` is the fraction of the window's hours that have a reading; a reading exactly at the end of the
    window counts towards the last hour. The standard deviation is null for a single reading, and the slope is null
    if all readings share one timestamp.
    """
    hour_index = f"least(CAST(offset_hours AS INT), {hours - 1})"
    hour_bit = f"shiftleft(1L, {hour_index} % 64)"
    bitmap_words = (
        f"bit_or(IF({hour_index} DIV 64 = {i}, {hour_bit}, 0L))"
        for i in range(math.ceil(hours / 64))
    )
    return summarize(
        readings_df,
        SIGNAL_KEY,
        "stddev_samp(valuenum) AS value_stddev",
        "IF(min(charttime) < max(charttime), regr_slope(valuenum, offset_hours), NULL) AS slope_per_hour",
        f"count(*) / {hours} AS readings_per_hour",
        f"({' + '.join(f'bit_count({word})' for word in bitmap_words)}) / {hours} AS completeness",
    )


def aggregate_totals_by_arrival(readings_df: DataFrame, hours: int) -> DataFrame:
    """Aggregate signal totals by the hour readings were charted and the hour they became available, both rounded up.

    A reading is available (``known_hour``) once it is both charted and stored, or once charted if ``storetime`` is null.
    """
    charted_hour = "greatest(ceil(offset_hours), 1)"
    known_hour = f"least(greatest({charted_hour}, ceil({hours_between('intime', 'storetime')})), {hours + 1})"
    bucketed_df = readings_df.selectExpr(
        "*", f"{charted_hour} AS charted_hour", f"{known_hour} AS known_hour"
    )
    return aggregate_reading_totals(
        bucketed_df, [*SIGNAL_KEY, "charted_hour", "known_hour"]
    )


def repartition_by_stay(arrivals_df: DataFrame, hours: int) -> DataFrame:
    """Repartition by stay, so that exploding and aggregating by hour needs no further shuffle and does not spill.

    ``arrivals_df`` should be a materialized output of ``aggregate_totals_by_arrival``, as this triggers a count.
    """
    n_partitions = math.ceil(arrivals_df.count() * hours / EXPLODED_ROWS_PER_PARTITION)
    return arrivals_df.repartition(
        max(n_partitions, get_shuffle_partitions(arrivals_df.sparkSession)), "stay_id"
    )


def compute_as_of_totals(arrivals_df: DataFrame, hours: int) -> DataFrame:
    """Compute each stay's signal totals as of each hour from the output of ``aggregate_totals_by_arrival``."""
    available_df = arrivals_df.where(f"known_hour <= {hours}")
    exploded_df = available_df.selectExpr(
        "*", f"explode(sequence(known_hour, {hours})) AS {AS_OF_COLUMN}"
    )
    return summarize(exploded_df, [*SIGNAL_KEY, AS_OF_COLUMN], *TOTALS_MERGE_EXPRS)


def compute_reading_backlog(arrivals_df: DataFrame, hours: int) -> DataFrame:
    """Count available and pending (charted but not yet stored) readings per stay and hour.

    ``arrivals_df`` is the output of ``aggregate_totals_by_arrival``.
    """
    return summarize(
        arrivals_df.selectExpr(
            "*", f"explode(sequence(charted_hour, {hours})) AS {AS_OF_COLUMN}"
        ),
        ["stay_id", AS_OF_COLUMN],
        f"sum(IF(known_hour <= {AS_OF_COLUMN}, value_count, 0)) AS n_known",
        f"sum(IF(known_hour > {AS_OF_COLUMN}, value_count, 0)) AS n_pending",
    )
