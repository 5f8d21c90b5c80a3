"""Co-occurrence counts between the tokens of two tokenizers, computed from the alignments of a corpus.

Every A token in an alignment group is *linked* to every B token in that group. Links are never materialized as
rows: tasks aggregate them by id pair and collapse repeated ids within a group, so even a group of a million
repeated tokens stays small.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardcast.functions.sql import quoted, summarize
from wardcast.llm.alignment import BOTH_END, SIDES, TOKEN_COLUMNS
from wardcast.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    release_freed_memory,
    to_struct_list_array,
    slice_by_text_bytes,
    unpack_binary,
)
from wardcast.llm.corpus import share
from wardcast.sources.scratch import materialize

# An id pair is packed into one integer, leaving the high bits free for the row index within a batch.
ID_BITS = 21
PAIR_BITS = 2 * ID_BITS
PAIR_KEY_EXPR = f"shiftleft(a_id, {ID_BITS}) | b_id AS pair"

OVERLAPS_AT_ONCE = 1 << 16
PAIRS_PER_FLUSH = 1 << 21

# Broadcast at most this many of the most frequent pairs. The rest are rare, so they do not skew the join.
MAX_BROADCAST_PAIRS = 1 << 20


class Links(NamedTuple):
    """One entry per group and distinct id pair: the batch ``row`` index, the packed ``pair``, and its ``n_links``."""

    row: np.ndarray
    pair: np.ndarray
    n_links: np.ndarray


def _iter_group_links(
    overlaps: np.ndarray, ids: Sequence[np.ndarray], row_offsets: np.ndarray
) -> Iterator[Links]:
    """Yield the links of complete groups: first one-to-one groups (the common case), then multi-token groups."""
    is_group_end = overlaps == BOTH_END
    is_single = is_group_end & np.append(True, is_group_end[:-1])
    single_indices = np.flatnonzero(is_single)
    multi_indices = np.flatnonzero(~is_single)
    single_masks = [is_single[overlaps & end_flag > 0] for end_flag in SIDES.values()]
    a_id, b_id = (
        side_ids[mask].astype(np.int64) for side_ids, mask in zip(ids, single_masks)
    )
    yield Links(
        lengths_to_parent_indices(np.diff(single_indices.searchsorted(row_offsets))),
        a_id << ID_BITS | b_id,
        np.ones_like(a_id),
    )

    overlaps, is_group_end, sides = (
        overlaps[multi_indices],
        is_group_end[multi_indices],
        [],
    )
    groups = np.cumsum(is_group_end) - is_group_end
    row = lengths_to_parent_indices(
        np.diff(multi_indices[is_group_end].searchsorted(row_offsets))
    )
    for end_flag, side_ids, single_mask in zip(SIDES.values(), ids, single_masks):
        keys, counts = np.unique(
            groups[overlaps & end_flag > 0] << ID_BITS | side_ids[~single_mask],
            return_counts=True,
        )
        sides.append((keys >> ID_BITS, keys & 2**ID_BITS - 1, counts))
    (a_group, a_id, a_counts), (b_group, b_id, b_counts) = sides
    n_b = np.bincount(b_group)
    a_index = lengths_to_parent_indices(n_b[a_group])
    b_index = concat_ranges(lengths_to_offsets(n_b)[a_group], n_b[a_group])
    yield Links(
        row[a_group][a_index],
        a_id[a_index] << ID_BITS | b_id[b_index],
        a_counts[a_index] * b_counts[b_index],
    )


def _iter_links(batch: pa.RecordBatch) -> Iterator[Links]:
    """Yield the links of a batch of alignments, in chunks of ``OVERLAPS_AT_ONCE`` overlaps extended to a group end."""
    (overlaps, offsets), remaining_ids, start = unpack_binary(batch["overlaps"]), [], 0
    for column, end_flag in SIDES.items():
        packed_ids = unpack_binary(batch[column])[0]
        remaining_ids.append(
            packed_ids.view(
                "<u2"
                if len(packed_ids) == 2 * np.count_nonzero(overlaps & end_flag)
                else "<u4"
            )
        )
    is_group_end = overlaps == BOTH_END
    while start < len(overlaps):
        last = min(start + OVERLAPS_AT_ONCE, len(overlaps)) - 1
        chunk = overlaps[start : last + is_group_end[last:].argmax() + 1]
        n_tokens = ([np.count_nonzero(chunk & end_flag)] for end_flag in SIDES.values())
        ids, remaining_ids = zip(*map(np.split, remaining_ids, n_tokens))
        yield from _iter_group_links(chunk, ids, offsets - start)
        start += len(chunk)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_text_bytes(batch["overlaps"], OVERLAPS_AT_ONCE)
    )
    release_freed_memory()


def _distinct_pairs_per_row(batch: pa.RecordBatch) -> np.ndarray:
    """Return the linked pairs, deduplicated within each row."""

    def deduplicate(keys: np.ndarray) -> np.ndarray:
        keys.sort()
        return keys[run_start_mask(keys)]

    chunks = (
        deduplicate(links.row << PAIR_BITS | links.pair) for links in _iter_links(batch)
    )
    return (
        deduplicate(np.concatenate([np.empty(0, np.int64), *chunks])) & 2**PAIR_BITS - 1
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate(buffer: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n_documents = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch(
            [*np.divmod(pairs, 2**ID_BITS), n_documents],
            ["a_id", "b_id", "n_documents"],
        )

    buffer = []
    for batch in _split_batches(batches):
        buffer.append(_distinct_pairs_per_row(batch))
        if sum(map(len, buffer)) >= PAIRS_PER_FLUSH:
            yield aggregate(buffer)
            buffer = []
    if buffer:
        yield aggregate(buffer)


def count_token_pairs(alignments: DataFrame) -> DataFrame:
    """Count the rows that link each ``a_id`` and ``b_id``, as ``n_documents``.

    ``is_best`` flags the pair with the highest count for each A id, including ties. Duplicate rows count separately.
    """
    partial_counts = alignments.select(*TOKEN_COLUMNS).mapInArrow(
        _count_pairs, "a_id long, b_id long, n_documents long"
    )
    counts = summarize(
        partial_counts, ["a_id", "b_id"], "sum(n_documents) AS n_documents"
    )
    return counts.selectExpr(
        "*", "n_documents = max(n_documents) OVER (PARTITION BY a_id) AS is_best"
    )


def _find_frequency_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most ``max_pairs`` counts are at or above it."""
    histogram = sorted(
        counts.selectExpr("length(bin(n_documents)) AS bits")
        .groupBy("bits")
        .count()
        .collect()
    )[::-1]
    cumulative = zip(histogram, accumulate(n_pairs for _, n_pairs in histogram))
    return next(
        (2**bits for (bits, _), n_pairs in cumulative if n_pairs > max_pairs), 1
    )


def link_statistics(
    alignments: DataFrame, counts: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace the token columns of the alignments with ``n_links``, ``n_best`` and ``count_sum``.

    ``counts`` is a materialized result of ``count_token_pairs``. ``n_best`` is the number of links whose pair has
    ``is_best`` set, and ``count_sum`` is the sum of the pair counts over all links. Pairs missing from ``counts``
    contribute 0. Rows without tokens get zeros.
    """
    is_frequent = f"n_documents >= {_find_frequency_threshold(counts, broadcast_pairs)}"
    keyed_counts = counts.selectExpr(
        PAIR_KEY_EXPR, "n_documents", "bigint(is_best) AS is_best"
    )
    frequent_pairs = share(
        alignments.sparkSession,
        keyed_counts.where(is_frequent).toArrow().to_pandas().set_index("pair"),
    )

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_best, n_documents = (
            np.append(frequent_pairs.value[name], 0)
            for name in ("is_best", "n_documents")
        )
        for batch in _split_batches(batches):
            sums = np.zeros((3, len(batch)), np.int64)
            unmatched = [np.empty((3, 0), np.int64)]
            for links in _iter_links(batch):
                pair_index, row_starts = frequent_pairs.value.index.get_indexer(
                    links.pair
                ), np.flatnonzero(run_start_mask(links.row))
                for total, weight in zip(
                    sums, (1, is_best[pair_index], n_documents[pair_index])
                ):
                    total[links.row[row_starts]] += np.add.reduceat(
                        links.n_links * weight, row_starts
                    )
                unmatched.append([field[pair_index < 0] for field in links])
            row, pair, n_links = (unsorted := np.hstack(unmatched))[
                :, unsorted[0].argsort()
            ]
            rare_column = to_struct_list_array(
                row.searchsorted(np.arange(len(batch) + 1)), pair=pair, n_links=n_links
            )
            passthrough = batch.drop_columns(list(TOKEN_COLUMNS))
            yield pa.record_batch(
                [*passthrough.columns, *sums, rare_column], schema.names
            )

    sum_exprs = {"n_best": "n_links * is_best", "count_sum": "n_links * n_documents"}
    placeholder_exprs = (
        *(f"0L AS {name}" for name in ("n_links", *sum_exprs)),
        "array(struct(0L AS pair, 0L AS n_links)) AS _rare",
    )
    schema = (
        alignments.drop(*TOKEN_COLUMNS)
        .selectExpr("*", *placeholder_exprs)
        .schema.toNullable()
    )
    partial_stats = materialize(
        alignments.mapInArrow(compute_partial_stats, schema).selectExpr(
            "*", "monotonically_increasing_id() AS _row"
        )
    )
    rare_links = partial_stats.selectExpr("_row", "inline(_rare)").join(
        keyed_counts.where(f"NOT {is_frequent}"), "pair"
    )
    rare_stats = summarize(
        rare_links,
        ["_row"],
        *(f"sum({expr}) AS _{name}" for name, expr in sum_exprs.items()),
    )
    total_exprs = (f"{name} + coalesce(_{name}, 0) AS {name}" for name in sum_exprs)
    return partial_stats.join(rare_stats, "_row", "left").selectExpr(
        *map(quoted, schema.names[:-3]), *total_exprs
    )
