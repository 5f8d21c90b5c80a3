"""Explode alignments into joinable rows and project per-token values from one tokenization onto the other."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardcast.functions.sql import summarize
from wardcast.llm.alignment import BOTH_END, SIDES, TOKEN_COLUMNS
from wardcast.llm.arrays import lengths_to_offsets, unpack_binary
from wardcast.llm.corpus import share
from wardcast.llm.token_bytes import Vocabulary

ROWS_AT_ONCE = 1 << 16
OVERLAP_COLUMNS = (
    "doc_id",
    "group",
    "a_position",
    "a_id",
    "b_position",
    "b_id",
    "start",
    "end",
)


class _DocumentCumulativeSums:
    """Per-document cumulative sums over chunks of overlaps, where a document may span several chunks."""

    def __init__(self):
        self._carried = Counter()

    def before(
        self, name: str, values: np.ndarray, doc_starts: np.ndarray
    ) -> np.ndarray:
        """Return the exclusive prefix sum at each overlap within its document.

        ``doc_starts`` is relative to this chunk, so it is negative if the document started in an earlier one.
        """
        prefix_sums = lengths_to_offsets(values)
        sums = prefix_sums[:-1] + np.where(
            doc_starts < 0,
            self._carried[name],
            -prefix_sums.take(doc_starts, mode="clip"),
        )
        self._carried[name] = sums[-1] + values[-1]
        return sums


def _iter_overlap_batches(
    batch: pa.RecordBatch, token_lengths: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    (overlaps, offsets), id_buffers, sums = (
        unpack_binary(batch["overlaps"]),
        [unpack_binary(batch[column]) for column in SIDES],
        _DocumentCumulativeSums(),
    )
    for chunk_start in range(0, len(overlaps), ROWS_AT_ONCE):
        chunk = overlaps[chunk_start : chunk_start + ROWS_AT_ONCE]
        row = offsets.searchsorted(chunk_start + np.arange(len(chunk)), "right") - 1
        doc_starts = offsets[row] - chunk_start
        token_columns = []
        starts = []
        ends = []
        for (side, end_flag), (data, byte_offsets), lengths in zip(
            SIDES.items(), id_buffers, token_lengths
        ):
            all_ids = data.view("<u2" if len(lengths) <= 2**16 else "<u4")
            is_token_end = chunk & end_flag > 0
            position = sums.before(f"{side} tokens", is_token_end, doc_starts)
            ids = all_ids[byte_offsets[row] // all_ids.itemsize + position].astype(
                np.int64
            )
            token_columns += [position, ids]
            starts.append(
                sums.before(f"{side} bytes", lengths[ids] * is_token_end, doc_starts)
            )
            ends.append(starts[-1] + lengths[ids])
        group = sums.before("groups", chunk == BOTH_END, doc_starts)
        byte_range = (np.maximum(*starts), np.minimum(*ends))
        yield pa.record_batch(
            [batch["doc_id"].take(row), group, *token_columns, *byte_range],
            OVERLAP_COLUMNS,
        )


def token_overlaps(alignments: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Explode the output of ``align_tokens`` into one row per pair of A and B tokens that share at least one byte.

    Positions and ``group`` are zero-based within each document. ``start`` and ``end`` (exclusive) give the shared
    byte range in the space-prefixed text. A document's rows therefore cover that text without gaps or overlaps,
    and there are fewer rows than A and B tokens combined.

    No shuffle is required, and long texts are unpacked in chunks. Texts without tokens produce no rows. Duplicate
    documents produce duplicate rows, and null ids are preserved.
    """
    token_lengths = share(
        alignments.sparkSession,
        [pc.binary_length(vocabulary.token_bytes).to_numpy() for vocabulary in (a, b)],
    )

    def explode_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            overlap_batch
            for batch in batches
            for overlap_batch in _iter_overlap_batches(batch, token_lengths.value)
        )

    schema = ", ".join(f"{name} bigint" for name in OVERLAP_COLUMNS)
    return alignments.select("doc_id", *TOKEN_COLUMNS).mapInArrow(
        explode_overlaps, schema
    )


def project_token_values(overlaps: DataFrame, values: DataFrame) -> DataFrame:
    """Project a ``value`` keyed by ``doc_id`` and ``a_position``, such as a model's loss, onto the B tokens.

    Each ``b_position`` gets a ``total``, which allocates the A tokens' values in proportion to shared bytes and so
    preserves each group's sum, and a byte-weighted ``mean``, which suits labels and weights. Values that are missing,
    null or have a null id are ignored, and B tokens left without a value produce no row. Duplicate rows count
    separately.
    """
    sized_overlaps = overlaps.selectExpr(
        "doc_id", "a_position", "b_position", "b_id", "end - start AS n_bytes"
    )
    a_bytes_expr = "sum(n_bytes) OVER (PARTITION BY doc_id, a_position) AS a_bytes"
    non_null_values = values.select("doc_id", "a_position", "value").where(
        "value IS NOT NULL"
    )
    return summarize(
        sized_overlaps.selectExpr("*", a_bytes_expr).join(
            non_null_values, ["doc_id", "a_position"]
        ),
        ["doc_id", "b_position", "b_id"],
        "sum(double(value) * n_bytes / a_bytes) AS total",
        "sum(double(value) * n_bytes) / sum(n_bytes) AS mean",
    )
