"""Skew-aware joins of large fact tables to lookups with few rows per key, and repartitioning of small tables."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from wardcast.functions.sql import literal_list, quoted
from wardcast.session import get_shuffle_partitions
from wardcast.settings import SEED
from wardcast.sources.sizes import (
    get_broadcast_threshold,
    fits_broadcast,
    estimate_max_bytes,
)

HOT_KEY_SAMPLE_FRACTION = 0.01

# Maximum lookup size per shuffle partition for a shuffle hash join, since its hash table cannot spill.
HASHED_BYTES = 32 << 20


def skew_aware_join(
    facts: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join without sending all fact rows of a hot key to one task.

    A lookup known to be small is broadcast, so the facts are not shuffled. Otherwise the join is
    salted. Adaptive skew handling is not enough here: by default Spark does not split a skewed join
    that is followed by an aggregation on the same key. Without such an aggregation, a plain join is
    equally safe and avoids the extra pass to detect hot keys.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how)


def join_unsorted(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Like ``skew_aware_join``, but use a hash join to stream a much larger fact table without buffering or spilling.

    Falls back to a sort-merge join only if the lookup is too large to hash across the shuffle partitions.
    """
    lookup_bytes = estimate_max_bytes(lookup)
    if lookup_bytes <= get_broadcast_threshold(lookup):
        return facts.join(broadcast(lookup), keys, how)
    can_hash_join = lookup_bytes <= HASHED_BYTES * get_shuffle_partitions(
        facts.sparkSession
    )
    return salted_join(
        facts, lookup.hint("shuffle_hash") if can_hash_join else lookup, keys, how
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the fact rows of each hot key and replicates its lookup rows per salt.

    Hot keys are detected from a sample, which affects only partition balance, never the rows returned.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    row_hash = (
        f"xxhash64(spark_partition_id(), {', '.join(map(quoted, facts.columns))})"
    )
    salt_counts = estimate_salt_counts(facts, key_hash)
    if not salt_counts:
        return facts.join(lookup, keys, how)
    n_salts_expr = salt_count_expr(key_hash, salt_counts)
    # Hashing the partition id spreads duplicate rows across salts. Unlike a random salt, it is stable on task retry.
    salted_df = facts.selectExpr(
        "*", f"CAST(pmod({row_hash}, {n_salts_expr}) AS INT) AS _slice"
    )
    replicated_df = lookup.selectExpr(
        "*", f"explode(sequence(0, {n_salts_expr} - 1)) AS _slice"
    )
    return salted_df.join(replicated_df, [*keys, "_slice"], how).drop("_slice")


def estimate_salt_counts(facts: DataFrame, key_hash: str) -> dict[int, int]:
    """For each key larger than half a shuffle partition, estimate the number of salts that brings it below that size.

    The number of such keys is less than twice the partition count, so all are found and the result stays small.
    """
    max_hot_keys = 2 * get_shuffle_partitions(facts.sparkSession)
    sample_df = facts.selectExpr(f"{key_hash} AS key").sample(
        HOT_KEY_SAMPLE_FRACTION, SEED
    )
    key_counts = dict(
        sample_df.rollup("key").count().orderBy(desc("count")).take(max_hot_keys + 1)
    )
    rows_per_salt = max(key_counts.pop(None, 0) / max_hot_keys, 1)
    return {
        key: math.ceil(n_rows / rows_per_salt)
        for key, n_rows in key_counts.items()
        if n_rows > rows_per_salt
    }


def salt_count_expr(key_hash: str, salt_counts: Mapping[int, int]) -> str:
    """Return a SQL expression for the salt count of a row's key, from ``estimate_salt_counts`` or 1 by default.

    Keys with the same salt count share an IN list, because Spark probes a set by hash but scans a map linearly.
    """
    keys_by_salt_count = defaultdict(list)
    for key, n_salts in salt_counts.items():
        keys_by_salt_count[n_salts].append(key)
    when_clauses = " ".join(
        f"WHEN {key_hash} IN ({literal_list(keys)}) THEN {n}"
        for n, keys in keys_by_salt_count.items()
    )
    return (
        f"CASE WHEN {key_hash} NOT IN ({literal_list(salt_counts)}) THEN 1 {when_clauses} ELSE 1 END"
        if salt_counts
        else "1"
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition narrow rows over all shuffle partitions before expensive work, so Spark does not coalesce them by size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), key)
