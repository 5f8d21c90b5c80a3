"""Exact ranks and running totals within groups that are too large for one task.

A window partitioned by a class label or a model name would send a whole group to one task. To avoid
that skew, rows are first range-partitioned into buckets by sort key. Window functions run within each
bucket, and the totals of preceding buckets are added from an offsets table with one row per group and bucket.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardcast.functions.numeric import random_sort_key
from wardcast.functions.sql import array_literal, literal, summarize
from wardcast.session import get_shuffle_partitions
from wardcast.sources.scratch import materialize

BUCKETS_PER_PARTITION = 4
MAX_BUCKET_BITS = 14

# Bucket width for the range join in leave_one_out_medians: a target position is compared only with values in its bucket.
TIE_BREAKER_BUCKET_WIDTH = 4_096


@dataclass(frozen=True)
class BucketedOrder:
    """Ascending sort keys and an integer ``bucket`` expression that is non-decreasing in that sort order."""

    keys: tuple[str, ...]
    bucket: str


def _get_bucket_bits(df: DataFrame) -> int:
    return min(
        (
            BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession) - 1
        ).bit_length(),
        MAX_BUCKET_BITS,
    )


def build_random_order(df: DataFrame, key: str, seed: int, salt: str) -> BucketedOrder:
    """Build a deterministic random order of ``key``. Hashes are uniform, so their high bits give balanced buckets."""
    hash_expr = random_sort_key(key, seed, salt)
    return BucketedOrder(
        (hash_expr, key), f"shiftright({hash_expr}, {64 - _get_bucket_bits(df)})"
    )


def approx_quantile_edges(
    df: DataFrame, n_buckets: int, *exprs: str
) -> list[list[float]]:
    """Compute, in one pass, the distinct edges that split each expression into ``n_buckets`` roughly equal buckets."""
    quantiles = array_literal((i / n_buckets for i in range(1, n_buckets)), "double")
    sketch_exprs = (
        f"percentile_approx(CAST({expr} AS DOUBLE), {quantiles}, {2 * n_buckets})"
        for expr in exprs
    )
    return [sorted(set(edges or ())) for edges in df.selectExpr(*sketch_exprs).first()]


def bucket_index_expr(
    value_expr: str, edges: Sequence[float], result_expr: str = "_passed"
) -> str:
    """Build a binary search expression that counts the sorted ``edges`` strictly below ``value_expr``.

    ``result_expr`` can reference the count as ``_passed`` any number of times without repeating the search.
    """
    steps = array_literal(
        (2**bit for bit in reversed(range(len(edges).bit_length()))), "int"
    )
    is_above_edge = f"get({array_literal(edges, 'double')}, _passed + _step - 1) < CAST({value_expr} AS DOUBLE)"
    return f"aggregate({steps}, 0, (_passed, _step) -> IF({is_above_edge}, _passed + _step, _passed), _passed -> {result_expr})"


def build_value_order(
    df: DataFrame, value_expr: str, tie_breaker: str | None = None
) -> BucketedOrder:
    """Build an ascending order on a non-null numeric expression, bucketed by its quantiles in ``df``.

    A frequent value becomes a bucket edge. If a numeric ``tie_breaker`` is given, rows equal to an edge are
    sub-bucketed by it, so even a constant column is distributed across all tasks.
    """
    n_buckets = 2 ** _get_bucket_bits(df)
    if tie_breaker is None:
        return BucketedOrder(
            (value_expr,),
            bucket_index_expr(
                value_expr, *approx_quantile_edges(df, n_buckets, value_expr)
            ),
        )
    edges, tie_edges = approx_quantile_edges(df, n_buckets, value_expr, tie_breaker)
    is_on_edge = (
        f"get({array_literal(edges, 'double')}, _passed) = CAST({value_expr} AS DOUBLE)"
    )
    bucket_expr = f"_passed * {len(tie_edges) + 2}L + IF({is_on_edge}, 1 + {bucket_index_expr(tie_breaker, tie_edges)}, 0)"
    return BucketedOrder(
        (value_expr, tie_breaker), bucket_index_expr(value_expr, edges, bucket_expr)
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: BucketedOrder, measures: Mapping[str, str]
) -> DataFrame:
    """Add ``NAME_so_far`` (inclusive running total) and ``NAME_total`` (group total) for each named measure."""
    # Wrapping the group keys in a struct makes the join null-safe and lets it reuse the window's shuffle.
    bucketed_df = df.selectExpr(
        "*",
        f"coalesce({order.bucket}, 0) AS _bucket",
        f"struct({', '.join(by) or 0}) AS _group",
    )
    bucket_window = f"OVER (PARTITION BY _bucket, _group ORDER BY {', '.join(order.keys)} ROWS UNBOUNDED PRECEDING)"
    local_totals_df = bucketed_df.selectExpr(
        "*",
        *(
            f"sum({expr}) {bucket_window} AS _in_{name}"
            for name, expr in measures.items()
        ),
    )

    join_keys = ["_bucket", "_group"]
    offsets_df = summarize(
        bucketed_df,
        join_keys,
        *(f"sum({expr}) AS _{name}" for name, expr in measures.items()),
    ).selectExpr(
        *join_keys,
        *(
            f"sum(_{name}) OVER (PARTITION BY _group ORDER BY _bucket) - _{name} AS _before_{name}"
            for name in measures
        ),
        *(
            f"sum(_{name}) OVER (PARTITION BY _group) AS {name}_total"
            for name in measures
        ),
    )
    return local_totals_df.join(offsets_df, join_keys).selectExpr(
        *df.columns,
        *(f"{name}_total" for name in measures),
        *(f"_before_{name} + _in_{name} AS {name}_so_far" for name in measures),
    )


def with_rank(
    df: DataFrame, by: Sequence[str], order: BucketedOrder, output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group as ``output_col``."""
    numbered_df = with_running_totals(df, by, order, {"rows": "1"})
    return numbered_df.selectExpr(
        "* EXCEPT (rows_so_far, rows_total)", f"rows_so_far AS {output_col}"
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of each group's non-null values, using linear interpolation.

    Equal values are pre-aggregated before the shuffle, and no task holds all values of a group.
    """
    counts_df = materialize(
        summarize(
            df.where(f"{value_col} IS NOT NULL"), [*by, value_col], "count(*) AS n"
        )
    )
    cumulative_df = with_running_totals(
        counts_df, by, build_value_order(counts_df, value_col), {"n": "n"}
    )

    def build_quantile_expr(q: float) -> str:
        position = f"((n_total - 1) * {literal(q)})"
        lower, upper = (
            f"min({value_col}) FILTER (WHERE n_so_far > {round_fn}{position})"
            for round_fn in ("floor", "ceil")
        )
        fraction = f"max({position} % 1)"
        return f"(1 - {fraction}) * {lower} + {fraction} * {upper}"

    return summarize(
        cumulative_df,
        by,
        *(f"{build_quantile_expr(q)} AS {name}" for name, q in quantiles.items()),
    )


def exact_medians(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` of each group's non-null values, averaging the middle two for an even count."""
    return exact_quantiles(df, by, value_col, {"median": 0.5})


def leave_one_out_medians(
    df: DataFrame, by: Sequence[str], fold_col: str, value_col: str
) -> DataFrame:
    """Compute, for each group and fold, the exact ``median`` of the group's other folds.

    The median is null if the other folds have no values. A fold without values gets no row; use the median of the
    whole group instead, which is returned with a null ``fold_col``. ``by`` and ``fold_col`` must be non-null in ``df``.

    Rows are counted and sorted once, regardless of the number of folds. The overall position of the r-th out-of-fold
    value is r plus the number of in-fold values that precede it: those where the overall running count minus the
    fold's running count is at most r.
    """
    counts_df = materialize(
        summarize(
            df.where(f"{value_col} IS NOT NULL"),
            [*by, fold_col, value_col],
            "count(*) AS n",
        )
    )
    order = BucketedOrder(
        (value_col, fold_col), build_value_order(counts_df, value_col).bucket
    )
    cumulative_df = materialize(with_running_totals(counts_df, by, order, {"all": "n"}))

    median_ranks = (
        "(all_total - own_total - 1) div 2",
        "(all_total - own_total) div 2",
    )
    position_exprs = (
        f"max({rank}) + sum(IF(all_so_far - own_so_far <= {rank}, n, 0))"
        for rank in median_ranks
    )
    fold_cumulative_df = with_running_totals(
        cumulative_df, [*by, fold_col], order, {"own": "n"}
    )
    fold_positions_df = summarize(
        fold_cumulative_df,
        [*by, fold_col],
        f"array({', '.join(position_exprs)}) AS middle",
    )
    group_positions_df = cumulative_df.where("all_so_far = all_total").selectExpr(
        *by, "NULL", "array((all_total - 1) div 2, all_total div 2)"
    )
    targets_df = fold_positions_df.union(group_positions_df).selectExpr(
        *by, fold_col, "explode(middle) AS position"
    )

    buckets_expr = f"sequence((all_so_far - n) div {TIE_BREAKER_BUCKET_WIDTH}, (all_so_far - 1) div {TIE_BREAKER_BUCKET_WIDTH})"
    candidates_df = cumulative_df.selectExpr(
        *by, value_col, "n", "all_so_far", f"explode({buckets_expr}) AS stretch"
    )
    joined_df = targets_df.selectExpr(
        "*", f"position div {TIE_BREAKER_BUCKET_WIDTH} AS stretch"
    ).join(candidates_df, [*by, "stretch"], "left")
    middle_value = (
        f"IF(position >= all_so_far - n AND position < all_so_far, {value_col}, NULL)"
    )
    return summarize(joined_df, [*by, fold_col], f"sum({middle_value} / 2) AS median")
