"""Token alignment between two tokenizers, A and B, applied to the same texts.

In each batch, an as-of join keyed by document finds the token on the other side that covers each token's first
byte. Two tokens overlap if and only if one covers the other's start, so joining both ways yields all *overlaps*.
A *group* is a minimal run of tokens spanning the same bytes on both sides. It ends where both tokens of an overlap end.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_binary,
    rebatch_by_text_bytes,
)
from wardcast.llm.corpus import ID_AND_BYTES_EXPRS, share
from wardcast.llm.token_bytes import WORD_SEPARATOR_RE, JointEncoder, Vocabulary

# Each overlap is stored as a one-byte bitmask indicating which side's token ends there.
A_ENDS, B_ENDS, BOTH_END = 1, 2, 3
SIDES = {"a_ids": A_ENDS, "b_ids": B_ENDS}
TOKEN_COLUMNS = (*SIDES, "overlaps")
COUNT_COLUMNS = ("n_a", "n_b", "n_groups")

# Bytes of text aligned per batch. Longer texts are split at single spaces, which are always group boundaries.
BATCH_BYTES = 1 << 18


class Tokens(NamedTuple):
    """One tokenizer's output for a batch: token ``ids``, byte ``offsets`` and each document's ``first`` token index."""

    ids: np.ndarray
    offsets: np.ndarray
    first: np.ndarray

    def frame(self, **extra_columns: np.ndarray) -> pd.DataFrame:
        """Return a pandas DataFrame with each token's ``document`` index, ``start`` offset and any extra columns."""
        columns = {
            "document": lengths_to_parent_indices(np.diff(self.first)),
            "start": self.offsets[:-1],
            **extra_columns,
        }
        return pd.DataFrame(columns, copy=False)


def _tokenize_both(texts: pa.Array, encoder: JointEncoder) -> Iterator[Tokens]:
    ids, doc_offsets = encoder(texts)
    for id_start, id_end in (
        (0, encoder.first_b),
        (encoder.first_b, len(encoder.token_lengths)),
    ):
        positions = np.flatnonzero((ids >= id_start) & (ids < id_end))
        side_ids = ids.take(positions)
        id_dtype = "<u2" if id_end - id_start <= 2**16 else "<u4"
        offsets = lengths_to_offsets(encoder.token_lengths.take(side_ids))
        yield Tokens(
            (side_ids - id_start).astype(id_dtype),
            offsets,
            positions.searchsorted(doc_offsets),
        )


def find_covering_tokens(left: Tokens, right: Tokens) -> np.ndarray:
    """For each token in ``left``, return the index of the token in ``right`` that covers its first byte."""
    right_pdf = right.frame(token=np.arange(len(right.ids)))
    return pd.merge_asof(left.frame(), right_pdf, on="start", by="document")[
        "token"
    ].to_numpy()


def find_overlapping_tokens(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of each overlap, in text order."""
    # The index sum strictly increases across overlaps, so using it as the key sorts and deduplicates the union.
    a_index_by_sum = np.full(len(a.ids) + len(b.ids), -1)
    for a_idx, b_idx in (
        (np.arange(len(a.ids)), find_covering_tokens(a, b)),
        (find_covering_tokens(b, a), np.arange(len(b.ids))),
    ):
        a_index_by_sum[a_idx + b_idx] = a_idx
    index_sums = np.flatnonzero(a_index_by_sum >= 0)
    return (a_indices := a_index_by_sum.take(index_sums)), index_sums - a_indices


def _join_binary(parts: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(to_list_array(parts, offsets), separator)


def _align(texts: pa.Array, encoder: JointEncoder) -> dict:
    a, b = _tokenize_both(texts, encoder)
    a_indices, b_indices = find_overlapping_tokens(a, b)
    a_end = a.offsets[1:].take(a_indices)
    b_end = b.offsets[1:].take(b_indices)
    overlaps = np.uint8(A_ENDS) * (a_end <= b_end) + np.uint8(B_ENDS) * (b_end <= a_end)

    overlap_offsets = a_indices.searchsorted(a.first)
    group_ends = np.flatnonzero(a_end == b_end)
    group_offsets = group_ends.searchsorted(overlap_offsets)
    group_ids_by_side = (
        _join_binary(
            encoder.decimals.take(side.ids),
            np.append(0, indices.take(group_ends) + 1),
            ",",
        )
        for side, indices in ((a, a_indices), (b, b_indices))
    )
    return {
        **dict(zip(COUNT_COLUMNS, np.diff([a.first, b.first, group_offsets]))),
        "a_ids": pack_binary(a.ids, a.first),
        "b_ids": pack_binary(b.ids, b.first),
        "overlaps": pack_binary(overlaps, overlap_offsets),
        "groups": _join_binary(
            pc.binary_join_element_wise(*group_ids_by_side, "|"), group_offsets, ";"
        ),
    }


def _align_long(text: bytes, encoder: JointEncoder, chunk_bytes: int) -> dict:
    chunks, start = [], 0
    while start < len(text):
        end = (
            separator.start()
            if (separator := WORD_SEPARATOR_RE.search(text, start + chunk_bytes))
            else len(text)
        )
        aligned = _align(pa.array([text[start:end]]), encoder)
        if not aligned["n_groups"].any():
            return aligned
        chunks.append(pa.record_batch(aligned))
        start = end + 1
    combiners = {
        **dict.fromkeys(COUNT_COLUMNS, sum),
        **dict.fromkeys(TOKEN_COLUMNS, b"".join),
        "groups": ";".join,
    }
    return {
        name: [combiners[name](values)]
        for name, values in pa.Table.from_batches(chunks).to_pydict().items()
    }


def align_tokens(
    docs: DataFrame, a: Vocabulary, b: Vocabulary, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, both tokenizations of its space-prefixed text and their alignment, without a shuffle.

    ``a_ids`` and ``b_ids`` hold ``n_a`` and ``n_b`` little-endian token ids, two bytes each if the vocabulary fits
    and four otherwise. ``overlaps`` has one byte per overlap, and ``groups`` lists the token ids of the ``n_groups``
    groups in the format ``a1,a2|b1;a3|b2,b3``.

    A text yields no tokens if it is null, empty or invalid UTF-8, or if either tokenization does not round-trip.
    Long texts are aligned in chunks, which does not change the tokens. All rows are kept, including duplicates
    and null ids.
    """
    encoder_bc = share(docs.sparkSession, JointEncoder(a, b))

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, batch_bytes):
            if len(first_text := batch["text"][0].as_py() or b"") > batch_bytes:
                aligned = _align_long(first_text, encoder_bc.value, batch_bytes)
            else:
                aligned = _align(batch["text"], encoder_bc.value)
            yield pa.record_batch({"doc_id": batch["doc_id"], **aligned})

    numeric_fields = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint"
    schema = (
        f"{numeric_fields}, a_ids binary, b_ids binary, overlaps binary, groups string"
    )
    return docs.selectExpr(*ID_AND_BYTES_EXPRS).mapInArrow(align_partition, schema)
