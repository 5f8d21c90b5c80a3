"""Near-duplicate detection using SimHash fingerprints, bucketed by the anchors of a covering code.

Two fingerprints within Hamming distance ``d`` differ by at most ``d // 2`` bits in one of their 32-bit halves. The
anchors of a half are the codewords of a Hamming code, which has covering radius 1: every half has a *home* anchor
within one bit. Each fingerprint is replicated, as a *visitor*, to every anchor within that radius plus ``d // 2``,
which includes a home anchor of each of its neighbours (Afrati et al., 2014). For ``d = 3`` the replication
factor is about 33, spread over 2^28 anchors.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from wardcast.functions.sql import array_literal, summarize
from wardcast.llm.arrays import (
    to_bytes_list,
    flatten,
    lengths_to_parent_indices,
    concat_ranges,
    slice_by_size,
    rebatch_by_text_bytes,
)
from wardcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_sets,
)
from wardcast.llm.corpus import (
    WORK_BATCH_BYTES,
    with_hash_join_hint,
    join_findings,
    select_keyed_bytes,
)
from wardcast.operators.joins import skew_aware_join
from wardcast.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

HALF_BITS = 32
COVERING_RADIUS = 1

# Skewed anchors (over TILE_SIZE visitors) are split into tiles. Sampling 1 in SAMPLING_STEP fingerprints finds them.
TILE_SIZE = 8192
SAMPLING_STEP = 128
PAIRS_PER_BATCH = 1 << 20

# Matches a chunk that ends on a word boundary, so that long texts can be tokenized incrementally.
CHUNK_PATTERN = re.compile(rb".{1,500000}\S*", re.DOTALL)


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    words, n_words = [], 0
    for chunk in CHUNK_PATTERN.finditer(text):
        chunk_words = chunk[0].lower().split()
        words, n_words = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + chunk_words, n_words + len(chunk_words)
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        yield np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
    if 0 < n_words < shingle_words:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)], "<u8")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``row_key`` and 64-bit SimHash ``fingerprint`` of each row.

    A bit is set if it is set in more than half of the XXH64 shingle hashes. Text is split on ASCII whitespace,
    and only A-Z is lowercased. A text with too few words forms a single shingle; one with no words hashes to zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, WORK_BATCH_BYTES):
            fingerprints = np.array(
                [
                    _compute_simhash(text, shingle_words)
                    for text in to_bytes_list(batch["text"])
                ],
                np.int64,
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    fingerprints_df = select_keyed_bytes(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )
    return fingerprints_df.selectExpr(
        "struct(doc_id, text_hash) AS row_key", "fingerprint"
    )


def _syndrome(half_expr: str) -> str:
    """Build SQL for the Hamming syndrome: the XOR of the set bit positions, which is zero exactly for anchors."""
    parity_masks = [
        sum(1 << pos for pos in range(HALF_BITS) if pos >> bit & 1)
        for bit in range(HALF_BITS.bit_length() - 1)
    ]
    return " + ".join(
        f"bit_count({half_expr} & {mask}L) % 2 * {1 << bit}"
        for bit, mask in enumerate(parity_masks)
    )


def _flips_by_syndrome(radius: int) -> str:
    """Build a SQL array, indexed by syndrome, of XOR masks reaching an anchor within ``radius``, fewest bits first."""
    masks_by_syndrome = [[] for _ in range(HALF_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(HALF_BITS), weight):
            masks_by_syndrome[reduce(xor, positions, 0)].append(
                sum(1 << pos for pos in positions)
            )
    return f"array({', '.join(array_literal(masks, 'bigint') for masks in masks_by_syndrome)})"


def replicate_to_anchors(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``anchor``, ``fingerprint`` and ``at_home``: a visitor row per anchor in range, plus a row per home."""
    halves_expr = f"array(fingerprint & {(1 << HALF_BITS) - 1}L, shiftrightunsigned(fingerprint, {HALF_BITS}))"
    flips_expr = f"{_flips_by_syndrome(COVERING_RADIUS + max_distance // 2)}[{_syndrome('half')}]"
    return (
        fingerprints_df.selectExpr(
            "fingerprint", f"posexplode({halves_expr}) AS (side, half)"
        )
        .selectExpr("*", f"{flips_expr} AS flips")
        .selectExpr(
            "* EXCEPT (flips)",
            "posexplode_outer(array_prepend(flips, flips[0])) AS (nth, flip)",
        )
        .selectExpr(
            "(half ^ flip) * 2 + side AS anchor", "fingerprint", "nth = 0 AS at_home"
        )
    )


def _build_tiles(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Split each anchor's ``homes`` and ``visitors`` into bounded tiles that cover every home-visitor pair once."""
    step = min(SAMPLING_STEP, tile_size)
    sample_df = replicate_to_anchors(
        fingerprints_df.where(f"pmod(xxhash64(fingerprint, 1), {step}) = 0"),
        max_distance,
    )
    split_counts_df = summarize(
        sample_df,
        ["anchor"],
        f"ceil(count_if(NOT at_home) * {step} / {tile_size}) AS cuts",
    )
    salted_df = (
        replicate_to_anchors(fingerprints_df, max_distance)
        .join(
            with_hash_join_hint(materialize(split_counts_df.where("cuts > 1"))),
            "anchor",
            "left",
        )
        .fillna({"cuts": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), cuts) AS own",
            "explode(sequence(0, cuts - 1)) AS other",
        )
        .selectExpr("*", "IF(at_home, own * cuts + other, other * cuts + own) AS tile")
    )
    agg_exprs = (
        "collect_list(fingerprint) FILTER (WHERE at_home) AS homes",
        "collect_list(fingerprint) FILTER (WHERE NOT at_home) AS visitors",
    )
    tiles_df = summarize(salted_df, ["anchor", "tile"], *agg_exprs)
    return tiles_df.where(
        "size(homes) > 0 AND exists(visitors, visitor -> visitor != homes[0] OR size(homes) > 1)"
    )


def _find_spanning_edges(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each tile's homes with its visitors, returning one edge per fingerprint instead of all matching pairs."""
    (homes, home_offsets), (visitors, visitor_offsets) = flatten(
        tiles["homes"]
    ), flatten(tiles["visitors"])
    nodes, node_indices = np.unique(
        np.concatenate([homes, visitors]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    tile_idx = lengths_to_parent_indices(np.diff(home_offsets))
    visitor_starts = visitor_offsets[tile_idx]
    n_visitors = np.diff(visitor_offsets)[tile_idx]
    for chunk in slice_by_size(n_visitors, PAIRS_PER_BATCH):
        home_idx = chunk.start + lengths_to_parent_indices(n_visitors[chunk])
        visitor_idx = concat_ranges(visitor_starts[chunk], n_visitors[chunk])
        is_match = (
            np.bitwise_count((homes[home_idx] ^ visitors[visitor_idx]).view(np.uint64))
            <= max_distance
        )
        union_sets(
            roots,
            node_indices[home_idx[is_match]],
            node_indices[len(homes) + visitor_idx[is_match]],
        )
    return build_star_edges(nodes, roots)


def fingerprint_components(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Given distinct fingerprints, return ``fingerprint`` and ``component`` for those with a near neighbour."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.list_value_length(batch["visitors"]).to_numpy(), PAIRS_PER_BATCH
            ):
                yield _find_spanning_edges(batch[chunk], max_distance)

    edges_df = _build_tiles(fingerprints_df, max_distance, tile_size).mapInArrow(
        generate_edges, EDGE_SCHEMA
    )
    return connected_components(edges_df).toDF("fingerprint", "component")


def _group_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``component`` and its ``first`` row by id, nulls last."""
    distinct_df = materialize(
        summarize(
            fingerprints_df,
            ["fingerprint"],
            "min(struct(row_key.doc_id IS NULL, row_key)) AS first",
        )
    )
    joined_df = distinct_df.join(
        fingerprint_components(distinct_df.select("fingerprint"), max_distance),
        "fingerprint",
        "left",
    )
    return joined_df.selectExpr(
        "fingerprint", "first", "coalesce(component, fingerprint) AS component"
    )


def _select_representatives(grouped_df: DataFrame) -> DataFrame:
    """Return each ``component`` with its ``leader``, the row key with the smallest id."""
    return summarize(grouped_df, ["component"], "min(first).row_key AS leader")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in
    the connected component. No edge is missed. Fingerprints are deduplicated first, so duplicates add no comparisons.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Long texts are never truncated.
    Each row is grouped by its own text, even if its id is null or duplicated; ``component_id`` is null only
    if every id in the group is null.
    """
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    grouped_df = materialize(_group_fingerprints(fingerprints_df, max_distance))
    with_representative_df = grouped_df.join(
        materialize(_select_representatives(grouped_df)), "component"
    )
    component_ids_df = materialize(
        with_representative_df.selectExpr(
            "fingerprint", "leader.doc_id AS component_id"
        )
    )
    return skew_aware_join(fingerprints_df, component_ids_df, "fingerprint").select(
        "row_key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each group found by ``near_duplicate_groups``."""
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    representatives_df = _select_representatives(
        _group_fingerprints(fingerprints_df, max_distance)
    ).selectExpr("leader AS row_key", "true AS is_choice")
    flagged_keys_df = fingerprints_df.selectExpr("row_key", "false AS is_choice").union(
        representatives_df
    )
    counts_df = summarize(
        flagged_keys_df,
        ["row_key"],
        "bool_or(is_choice) AS leads",
        "count_if(NOT is_choice) AS copies",
    )
    duplicate_keys_df = materialize(counts_df.where("NOT leads OR copies > 1"))
    unique_df = join_findings(docs, duplicate_keys_df, "left_anti")
    repeated_representatives_df = duplicate_keys_df.where("leads")
    if repeated_representatives_df.isEmpty():
        return unique_df
    repeated_docs_df = join_findings(
        docs, repeated_representatives_df, "left_semi", rare=True
    )
    return unique_df.union(repeated_docs_df.dropDuplicates(["doc_id", "text"]))
