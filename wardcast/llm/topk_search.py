"""Exact top-k search by inner product, pruned with the means and standard deviations of vector segments.

Over a segment of n components, the squared distance between two vectors is at least
``n * ((mean - mean')^2 + (std - std')^2)`` (Hwang, Han and Ahn, 2012). An inner product is
``(|q|^2 + |x|^2 - distance^2) / 2``, so that lower bound on the distance is an upper bound on the score.
Finer segments give tighter bounds, and only pairs that pass every level are scored exactly.

Vectors with similar statistics are stored together in blocks. Each query first probes its most promising block to
obtain a score threshold. It then probes only the blocks whose min/max statistics allow it to reach that threshold.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wardcast.functions.sql import summarize
from wardcast.llm.arrays import run_start_mask, to_padded_matrix, run_start_indices
from wardcast.llm.vectors import NO_NULL_COMPONENTS_EXPR
from wardcast.session import get_shuffle_partitions
from wardcast.sources.scratch import materialize

# Vector components per query or candidate block, and block summaries per page.
BLOCK_CELLS = 1 << 19
BLOCKS_PER_PAGE = 4_096

# Number of query blocks served by each replica of a candidate block.
QUERIES_PER_REPLICA = 16

# Batch sizes: queries and candidates per bound computation, and vector components per exact scoring step.
QUERY_BATCH_SIZE = 256
CANDIDATE_BATCH_SIZE = 512
SCORING_BATCH_CELLS = 1 << 18

# Bounds are doubles. This tolerance, relative to the vector norms, keeps rounding errors from pruning a true hit.
BOUND_TOLERANCE = 1e-9

# Scores are clamped to this range. NO_SCORE also serves as the threshold that every score meets.
NO_SCORE, HIGHEST = -(2**63) + 1, 2**63 - 1

PROBE_SCHEMA = "block bigint, query_block bigint, queries struct<ids binary, vectors binary, to_beat binary>"
BLOCK_SCHEMA = "block bigint, ids binary, vectors binary, outline binary"
HIT_SCHEMA = "block bigint, query_id bigint, vec_id bigint, score bigint"


def compute_segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return scaled means and standard deviations for 1, 4, 16, ... segments. The finest level is half as wide as a vector."""
    width, levels = vectors.shape[1], []
    for size in sorted(
        {4, *(width >> shift for shift in range(0, width.bit_length() - 2, 2))},
        reverse=True,
    ):
        segments = vectors.reshape(len(vectors), width // size, size)
        levels.append(
            math.sqrt(size) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        )
    return levels


class VectorBlock(NamedTuple):
    """Vectors with their ids, L2 norms (``lengths``) and coarse-to-fine segment statistics (``levels``)."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        """Build a block from a matrix whose width is a power of two and at least 4."""
        return cls(
            ids,
            vectors,
            np.linalg.norm(vectors, axis=1),
            compute_segment_statistics(vectors),
        )

    @classmethod
    def stored(cls, row: pa.StructScalar) -> Self:
        """Deserialize a block from ``row``."""
        ids, vectors = (
            np.frombuffer(row[field].as_py(), np.int64) for field in ("ids", "vectors")
        )
        return cls.of(ids, vectors.reshape(len(ids), -1))

    def row(self, number: int) -> pa.RecordBatch:
        """Serialize the block to one row. ``outline`` holds the min, mean and max of the finest statistics and the norms."""
        stats = np.column_stack([self.levels[-1], self.lengths])
        summary = np.stack([stats.min(axis=0), stats.mean(axis=0), stats.max(axis=0)])
        arrays = {"ids": self.ids, "vectors": self.vectors, "outline": summary}
        return pa.record_batch(
            {
                "block": [number],
                **{name: [array.tobytes()] for name, array in arrays.items()},
            }
        )

    def pieces(self, size: int) -> list[Self]:
        """Split the block into blocks of at most ``size`` vectors."""
        slices = (slice(start, start + size) for start in range(0, len(self.ids), size))
        return [
            VectorBlock(
                self.ids[s],
                self.vectors[s],
                self.lengths[s],
                [level[s] for level in self.levels],
            )
            for s in slices
        ]


def _min_required_bound(to_beat: np.ndarray, norm_products: np.ndarray) -> np.ndarray:
    """Return the smallest upper bound at which a pair can still reach the query's score threshold."""
    return (
        np.where(to_beat == NO_SCORE, -np.inf, to_beat)[:, None]
        - BOUND_TOLERANCE * norm_products
    )


def prune_candidates(
    queries: VectorBlock, candidates: VectorBlock, to_beat: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs that may reach the threshold ``to_beat``, excluding self-matches.

    Segment statistics have the same norm as their vectors, so their inner product is an upper bound on the score.
    """
    min_bounds = _min_required_bound(
        to_beat, np.outer(queries.lengths, candidates.lengths)
    )
    pair_mask = queries.ids[:, None] != candidates.ids
    remaining_idx = np.arange(len(candidates.ids))
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        pair_mask &= query_stats @ candidate_stats[remaining_idx].T >= min_bounds
        if not (keep := pair_mask.any(axis=0)).all():
            pair_mask = pair_mask[:, keep]
            min_bounds = min_bounds[:, keep]
            remaining_idx = remaining_idx[keep]
    query_idx, column_idx = np.nonzero(pair_mask)
    return query_idx, remaining_idx[column_idx]


def _compute_exact_scores(
    queries: VectorBlock,
    candidates: VectorBlock,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Compute exact inner products, using arbitrary-precision integers where int64 could overflow."""
    scores = np.empty(len(query_idx), np.int64)
    batch_size = max(SCORING_BATCH_CELLS // queries.vectors.shape[1], 1)
    for start in range(0, len(query_idx), batch_size):
        chunk = slice(start, start + batch_size)
        query_vecs = queries.vectors[query_idx[chunk]]
        candidate_vecs = candidates.vectors[candidate_idx[chunk]]
        scores[chunk] = np.einsum("ij,ij->i", query_vecs, candidate_vecs)
        if (
            may_overflow := queries.lengths[query_idx[chunk]]
            * candidates.lengths[candidate_idx[chunk]]
            > HIGHEST / 2
        ).any():
            scores[chunk][may_overflow] = (
                (query_vecs[may_overflow].astype(object) * candidate_vecs[may_overflow])
                .sum(axis=1)
                .clip(NO_SCORE, HIGHEST)
            )
    return scores


def _select_top_candidates(
    queries: VectorBlock,
    candidate_batches: list[VectorBlock],
    k: int,
    to_beat: np.ndarray,
) -> np.ndarray:
    """Return query ids, candidate ids and scores for each query's top ``k`` candidates scoring at least ``to_beat``."""
    top_hits = np.empty((3, 0), np.int64)
    for candidates in candidate_batches:
        query_idx, candidate_idx = prune_candidates(queries, candidates, to_beat)
        scores = _compute_exact_scores(queries, candidates, query_idx, candidate_idx)
        top_hits = np.hstack(
            [
                top_hits,
                np.stack([query_idx, candidates.ids[candidate_idx], scores])[
                    :, scores >= to_beat[query_idx]
                ],
            ]
        )
        top_hits = top_hits[:, np.lexsort([top_hits[1], -top_hits[2], top_hits[0]])]
        rank = np.arange(top_hits.shape[1]) - run_start_indices(
            run_start_mask(top_hits[0])
        )
        to_beat[top_hits[0, rank == k - 1]] = top_hits[2, rank == k - 1]
        top_hits = top_hits[:, rank < k]
    return np.vstack([queries.ids[top_hits[0]], top_hits[1:]])


def _build_vector_blocks(rows: DataFrame, width: int, block_cells: int) -> DataFrame:
    """Pack vectors into blocks, sorted by the signs of their segment means from coarse to fine."""

    def add_sign_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = np.hstack(
                [
                    np.hsplit(level, 2)[0]
                    for level in compute_segment_statistics(
                        to_padded_matrix(batch["vector"], width)
                    )
                ]
            )
            signs = means[:, :62] > 0
            yield batch.append_column(
                "signs", pa.array(signs @ (1 << np.arange(signs.shape[1]))[::-1])
            )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_size = max(block_cells // width, 1)
        chunks = (
            batch[start : start + block_size]
            for batch in batches
            for start in range(0, len(batch), block_size)
        )
        for block_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            yield VectorBlock.of(
                chunk["vec_id"].to_numpy(), to_padded_matrix(chunk["vector"], width)
            ).row(block_id)

    signs_df = materialize(
        rows.mapInArrow(
            add_sign_bits, "vec_id bigint, vector array<bigint>, signs bigint"
        )
    )
    # Include a row id in the partition key to spread duplicate vectors across range partitions.
    partitioned_df = signs_df.selectExpr(
        "*", "monotonically_increasing_id() AS row"
    ).repartitionByRange("signs", "row")
    return materialize(
        partitioned_df.sortWithinPartitions("signs").mapInArrow(
            pack_blocks, BLOCK_SCHEMA
        )
    )


def _plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block in a ``page``, yield the queries that may reach their score threshold in it. If there are no
    thresholds yet (``known`` is null), route each query to the block whose mean statistics score highest.
    """
    for row in (row for batch in batches for row in batch.to_struct_array()):
        queries, known_scores, (block_ids, summaries) = (
            VectorBlock.stored(row),
            row["known"].as_py(),
            row["page"].values.flatten(),
        )
        mins, means, maxs = (
            np.frombuffer(b"".join(summaries.to_pylist()))
            .reshape(len(block_ids), 3, -1)
            .transpose(1, 2, 0)
        )
        score_by_query, probe_masks = dict(known_scores or ()), []
        thresholds = np.array(
            [
                score_by_query.get(query_id, NO_SCORE)
                for query_id in queries.ids.tolist()
            ]
        )
        for start in range(0, len(thresholds), QUERY_BATCH_SIZE):
            chunk = slice(start, start + QUERY_BATCH_SIZE)
            query_stats = queries.levels[-1][chunk]
            norm_bound = np.outer(queries.lengths[chunk], maxs[-1])
            if known_scores is None:
                probe_masks.append(
                    (query_stats @ means[:-1]).argmax(axis=1)[:, None]
                    == np.arange(len(block_ids))
                )
            else:
                upper_bound = np.minimum(
                    query_stats.clip(min=0) @ maxs[:-1]
                    + query_stats.clip(max=0) @ mins[:-1],
                    norm_bound,
                )
                probe_masks.append(
                    upper_bound >= _min_required_bound(thresholds[chunk], norm_bound)
                )
        for block_id, query_mask in zip(
            block_ids.to_pylist(), np.vstack(probe_masks).T
        ):
            if query_mask.any():
                arrays = {
                    "ids": queries.ids,
                    "vectors": queries.vectors,
                    "to_beat": thresholds,
                }
                routed_queries = pa.record_batch(
                    {
                        name: [array[query_mask].tobytes()]
                        for name, array in arrays.items()
                    }
                )
                routing_keys = {
                    "block": [block_id],
                    "query_block": [row["block"].as_py()],
                }
                yield pa.record_batch(
                    {**routing_keys, "queries": routed_queries.to_struct_array()}
                )


def plan_visits(asking: DataFrame, blocks: DataFrame) -> DataFrame:
    """Determine which ``queries`` of each query block probe each candidate ``block``, reading only its summary."""
    n_pages = max(math.ceil(blocks.count() / BLOCKS_PER_PAGE), 1)
    summaries = blocks.selectExpr(
        "block", "outline", f"pmod(xxhash64(block), {n_pages}) AS nth"
    )
    pages = summarize(
        summaries, ["nth"], "collect_list(struct(block, outline)) AS page"
    )
    query_page_pairs = asking.selectExpr(
        "*", f"explode(sequence(0L, {n_pages - 1})) AS nth"
    ).join(pages, "nth")
    return materialize(query_page_pairs.mapInArrow(_plan_probes, PROBE_SCHEMA))


def _search_blocks(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        queries, candidate_batches = VectorBlock.stored(
            row["queries"]
        ), VectorBlock.stored(row).pieces(CANDIDATE_BATCH_SIZE)
        thresholds = np.frombuffer(row["queries"]["to_beat"].as_py(), np.int64)
        query_batches = zip(
            queries.pieces(QUERY_BATCH_SIZE), batched(thresholds, QUERY_BATCH_SIZE)
        )
        hits = np.hstack(
            [
                _select_top_candidates(
                    chunk, candidate_batches, k, np.array(min_scores)
                )
                for chunk, min_scores in query_batches
            ]
        )
        query_block_ids = np.full(hits.shape[1], row["query_block"].as_py())
        yield pa.record_batch(
            [query_block_ids, *hits], ["block", "query_id", "vec_id", "score"]
        )


def _find_top_hits(asking: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits in the blocks it probes. Hot blocks are replicated to limit skew."""
    n_replicas = max(math.ceil(asking.count() / QUERIES_PER_REPLICA), 1)
    join_keys = ["block", "copy"]
    probes = plan_visits(asking, blocks).selectExpr(
        "*", f"pmod(xxhash64(query_block), {n_replicas}) AS copy"
    )
    replicas = (
        probes.select(*join_keys).distinct().join(blocks.drop("outline"), "block")
    )
    probes, replicas = (
        df.repartition(get_shuffle_partitions(blocks.sparkSession), *join_keys)
        for df in (probes, replicas)
    )
    hits = probes.join(replicas.hint("merge"), join_keys).mapInArrow(
        partial(_search_blocks, k), HIT_SCHEMA
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return hits.selectExpr("*", rank_expr).where(f"rank <= {k}")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    )
    return typed_df.where(f"vec_id IS NOT NULL AND {NO_NULL_COMPONENTS_EXPR}")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's ``k`` highest inner products.

    Both inputs have ``vec_id`` and an integer array ``vector``. A task holds one block of each at a time, so neither
    has to fit in memory. Ties are broken by the smaller id, and a query never matches a row with its own id.

    Rows with a null id, vector or component are ignored. Vectors may have any magnitude; an error is raised only if
    a returned score overflows 64 bits. Shorter vectors are zero-padded. Every candidate row is ranked, including
    duplicates; queries are deduplicated by id, keeping the smallest vector.
    """
    queries, candidates = summarize(
        _filter_valid_vectors(queries), ["vec_id"], "min(vector) AS vector"
    ), _filter_valid_vectors(candidates)
    # Components beyond the longest query vector do not contribute to any score.
    width = (
        1
        << max(
            (queries.selectExpr("max(size(vector))").first()[0] or 0) - 1, 3
        ).bit_length()
    )
    query_blocks, candidate_blocks = (
        _build_vector_blocks(df, width, block_cells) for df in (queries, candidates)
    )
    first_pass_queries = query_blocks.selectExpr(
        "*", "CAST(NULL AS MAP<BIGINT, BIGINT>) AS known"
    )
    kth_hits = _find_top_hits(first_pass_queries, candidate_blocks, k).where(
        f"rank = {k}"
    )
    thresholds = materialize(
        summarize(
            kth_hits,
            ["block"],
            "map_from_entries(collect_list(struct(query_id, score))) AS found",
        )
    )
    second_pass_queries = query_blocks.join(thresholds, "block", "left").selectExpr(
        *query_blocks.columns, "coalesce(found, map()) AS known"
    )
    checked_score_expr = f"IF(abs(score) < {HIGHEST}, score, raise_error('a score exceeds 64 bits')) AS score"
    return _find_top_hits(second_pass_queries, candidate_blocks, k).selectExpr(
        "query_id", "rank", "vec_id", checked_score_expr
    )
