"""Kaplan-Meier estimates of cumulative risk for right-censored stays (Kaplan and Meier, 1958)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, product

from wardcast.clinical import COMPOSITE_LABEL, OUTCOMES
from wardcast.functions.sql import summarize
from wardcast.functions.time import hours_between
from wardcast.operators.ordering import with_running_totals, build_value_order
from wardcast.sources.scratch import materialize


def compute_follow_up(labels_df: DataFrame) -> DataFrame:
    """Return the follow-up time in ``hours`` since ``prediction_start`` and the ``event`` indicator per label row.

    A stay without an event is censored at discharge or at the end of the prediction window, whichever comes first.
    """
    first_event_time = f"least({', '.join(f'{outcome}_time' for outcome in OUTCOMES)})"
    end_time = f"coalesce({first_event_time}, least(outtime, prediction_end))"
    return labels_df.selectExpr(
        "stay_id",
        f"{hours_between('prediction_start', end_time)} AS hours",
        f"{COMPOSITE_LABEL} AS event",
    )


def compute_risk_curves(
    follow_up_df: DataFrame, by: Sequence[str], last_hour: int
) -> DataFrame:
    """Compute at-risk, event and censored counts and cumulative risk per group and hour, up to ``last_hour``.

    ``follow_up_df`` is the output of ``compute_follow_up``. The estimate takes one exact step per distinct event time;
    a stay censored at that same time still counts as at risk. Equal times are pre-aggregated before the shuffle, and
    the number at risk is a distributed running total, so no task has to hold a whole group.
    """
    counts_df = materialize(
        summarize(
            follow_up_df,
            [*by, "hours"],
            "count(*) AS n_ended",
            "sum(event) AS n_events",
        )
    )
    steps_df = with_running_totals(
        counts_df, by, build_value_order(counts_df, "-hours"), {"watched": "n_ended"}
    ).selectExpr(
        *by,
        f"least(greatest(ceil(hours), 0), {last_hour + 1}) AS follow_up_hour",
        "n_ended",
        "n_events",
        "1 - n_events / watched_so_far AS spared",
    )
    hour_spine_df = (
        counts_df.select(*by)
        .distinct()
        .selectExpr("*", f"explode(sequence(1L, {last_hour}L))", "0L", "0L", "1D")
    )
    grouped_by_hour = steps_df.union(hour_spine_df).groupBy(*by, "follow_up_hour")
    totals_df = grouped_by_hour.agg(
        *(F.sum(c).alias(c) for c in ("n_ended", "n_events")),
        product("spared").alias("spared"),
    )
    hour_window = Window.partitionBy(*by).orderBy("follow_up_hour")
    return totals_df.select(
        *by,
        "follow_up_hour",
        F.sum("n_ended")
        .over(hour_window.rowsBetween(0, Window.unboundedFollowing))
        .alias("n_at_risk"),
        "n_events",
        expr("n_ended - n_events AS n_censored"),
        (1 - product("spared").over(hour_window)).alias("cumulative_risk"),
    ).where(f"follow_up_hour BETWEEN 1 AND {last_hour}")
