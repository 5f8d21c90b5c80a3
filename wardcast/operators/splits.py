"""Deterministic, exact-size train/test splits, folds and samples, plus display IDs and class weights.

Every random assignment is derived from a hash of the seed and the key, so it is independent of row
order and partitioning, and stable across task retries.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardcast.functions.numeric import safe_divide, random_sort_key
from wardcast.functions.sql import literal, summarize
from wardcast.operators.joins import skew_aware_join
from wardcast.operators.ordering import (
    BucketedOrder,
    build_random_order,
    with_running_totals,
    with_rank,
)
from wardcast.settings import EXPLANATION_SAMPLE, SEED, TEST_SHARE


def stratified_split(
    stays: DataFrame,
    label: str,
    by: Sequence[str] = (),
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
    key: str = "stay_id",
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``ceil(n * test_share)`` stays of each group, else 'train'.

    The test set preserves the class ratio of the 0/1 ``label``, with the positive count rounded half up.
    """
    order = build_random_order(stays, key, seed, "split")
    cumulative_df = with_running_totals(
        stays, by, order, {"stays": "1", "positives": label}
    )
    numerator = test_share.numerator
    denominator = test_share.denominator
    n_test = f"((stays_total * {numerator} + {denominator - 1}) div {denominator})"
    n_test_positive = f"((2 * CAST({n_test} AS DECIMAL(18)) * positives_total + stays_total) div (2 * stays_total))"
    is_test = f"""IF({label} = 1,
        positives_so_far <= {n_test_positive},
        stays_so_far - positives_so_far <= {n_test} - {n_test_positive})"""
    return cumulative_df.selectExpr(
        *stays.columns, f"IF({is_test}, 'test', 'train') AS split"
    )


def stratified_folds(
    split_df: DataFrame,
    label: str,
    folds: int,
    name: str,
    seed: int = SEED,
    key: str = "stay_id",
) -> DataFrame:
    """Assign the train stays to ``folds`` folds, numbered from 0 in column ``name``. Test stays get null.

    Assignment is round-robin over the positives and continues over the negatives, so fold sizes differ by at
    most one stay, both per class and in total. ``name`` salts the hash, so different names give independent folds.
    """
    measures = {
        "positives": f"IF(split = 'train', {label}, 0)",
        "negatives": f"IF(split = 'train', 1 - {label}, 0)",
    }
    cumulative_df = with_running_totals(
        split_df, (), build_random_order(split_df, key, seed, name), measures
    )
    index_expr = (
        f"IF({label} = 1, positives_so_far, positives_total + negatives_so_far) - 1"
    )
    return cumulative_df.selectExpr(
        *split_df.columns,
        f"IF(split = 'train', pmod({index_expr}, {folds}), NULL) AS {name}",
    )


def summarize_split(
    split_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count stays, patients and positives for 'train', 'test' and 'all'. An empty split still gets a row."""
    exploded_df = split_df.selectExpr(
        "*", "explode(array('train', 'test', 'all')) AS side"
    )
    per_patient_df = summarize(
        exploded_df,
        [*by, "side", "subject_id"],
        "count_if(side IN (split, 'all')) AS stays",
        f"count_if(side IN (split, 'all') AND {label} = 1) AS positives",
    )
    return summarize(
        per_patient_df.withColumnRenamed("side", "split"),
        [*by, "split"],
        "sum(stays) AS n_rows",
        "count_if(stays > 0 AND subject_id IS NOT NULL) AS n_patients",
        "sum(positives) AS n_positive",
        f"{safe_divide('sum(positives)', 'sum(stays)')} AS positive_rate",
    )


def class_weights(stays: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Add two weight columns that correct for class imbalance within each group.

    ``balanced_weight`` gives each class half the total weight. ``positive_weight`` leaves the
    negatives at 1 and scales the positives to the same total weight.
    """
    class_counts_df = summarize(stays, [*by, label], "count(*) AS n_class")
    total_expr = f"sum(n_class) OVER ({'PARTITION BY ' + ', '.join(by) if by else ''})"
    weights_df = class_counts_df.selectExpr(
        *by,
        label,
        f"{total_expr} / (2 * n_class) AS balanced_weight",
        f"IF({label} = 1, ({total_expr} - n_class) / n_class, 1D) AS positive_weight",
    )
    return skew_aware_join(stays, weights_df, [*by, label]).selectExpr(
        *stays.columns, "balanced_weight", "positive_weight"
    )


def sample_keys(
    stays: DataFrame,
    n: int = EXPLANATION_SAMPLE,
    seed: int = SEED,
    key: str = "stay_id",
) -> DataFrame:
    """Sample exactly ``min(n, rows)`` keys without replacement."""
    return (
        stays.selectExpr(key)
        .orderBy(expr(random_sort_key(key, seed, "sample")), key)
        .limit(n)
    )


def mark_sample(
    stays: DataFrame,
    n: int = EXPLANATION_SAMPLE,
    seed: int = SEED,
    key: str = "stay_id",
) -> DataFrame:
    """Add ``sampled``, true for the rows selected by ``sample_keys``."""
    sample_df = sample_keys(stays, n, seed, key).selectExpr(key, "true AS drawn")
    return stays.join(sample_df, key, "left").selectExpr(
        *stays.columns, "drawn IS NOT NULL AS sampled"
    )


def assign_display_ids(
    stays: DataFrame, prefix: str = "ICU", secret: str = "", key: str = "stay_id"
) -> DataFrame:
    """Build a crosswalk from each key to a consecutive ``display_id``, starting at ``ICU-00001`` by default.

    IDs are assigned in hash order, so they do not leak key order, timestamps or risk.
    With a ``secret``, they cannot be reconstructed from a list of the keys either.
    """
    keys_df = stays.selectExpr(key)
    hash_order = build_random_order(
        keys_df, f"sha2(concat({literal(secret)}, ':', {key}), 256)", SEED, "display"
    )
    numbered_df = with_rank(
        keys_df,
        (),
        BucketedOrder((hash_order.keys[0], key), hash_order.bucket),
        "number",
    )
    return numbered_df.selectExpr(
        key, f"format_string('%s-%05d', {literal(prefix)}, number) AS display_id"
    )
