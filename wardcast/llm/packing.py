"""Sequence packing: concatenate the tokens of all documents and split them into fixed-length training sequences."""

import os
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, rpad, transform
from tokenizers import Tokenizer

from wardcast.functions.sql import summarize
from wardcast.llm.arrays import (
    to_bytes_list,
    pack_binary,
    rebatch_by_text_bytes,
    unpack_binary,
)
from wardcast.llm.corpus import (
    ID_AND_BYTES_EXPRS,
    WORK_BATCH_BYTES,
    with_hash_join_hint,
    share,
)
from wardcast.llm.words import WHITESPACE, WordCache, alphabet, split_words
from wardcast.sources.scratch import materialize

SEQUENCE_LENGTH = 4096

# Token ids are stored as little-endian uint32, which a data loader can memory-map without parsing.
ID_TYPE = np.dtype("<u4")

# The tokenizer has a high per-text overhead, so words are encoded in batches, each word followed by a rare delimiter.
WORDS_PER_CALL = 128
MARKER = b"\x01"


class TokenEncoder:
    """Encodes texts as token ids using a ``tokenizers`` file, and appends ``end_id`` to each text.

    Set ``by_word`` if the tokenizer discards whitespace and no token spans it. A text's ids are then
    the concatenated ids of its words, so each distinct word is encoded only once.
    """

    def __init__(self, tokenizer_file: str, end_id: int, by_word: bool = False):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end_id = end_id
        self.marker_ids = self.tokenizer.encode(
            MARKER.decode(), add_special_tokens=False
        ).ids
        self.word_ids = (
            WordCache(self._encode_words, pa.large_binary()) if by_word else None
        )

    def _encode(self, text: bytes) -> np.ndarray:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _encode_each(self, texts: Iterable[bytes]) -> list[bytes]:
        return [self._encode(text).tobytes() for text in texts]

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        for batch in batched(words, WORDS_PER_CALL):
            ids = self._encode((b" " + MARKER + b" ").join([*batch, b""]))
            marker_positions = (
                np.flatnonzero(ids == self.marker_ids[0]).tolist()
                if len(self.marker_ids) == 1
                else []
            )
            if len(marker_positions) == len(batch):
                id_bytes, itemsize = ids.tobytes(), ID_TYPE.itemsize
                yield from [
                    id_bytes[itemsize * (prev_pos + 1) : itemsize * pos]
                    for prev_pos, pos in pairwise([-1, *marker_positions])
                ]
            else:
                yield from self._encode_each(batch)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary texts, returning the concatenated token ids and each text's offset into them."""
        if self.word_ids:
            words, first_word_indices = split_words(
                texts, alphabet(WHITESPACE, lower=False)
            )
            data, word_offsets = unpack_binary(self.word_ids(words))
            offsets = word_offsets[first_word_indices]
        else:
            data, offsets = unpack_binary(
                pa.array(self._encode_each(to_bytes_list(texts)), pa.large_binary())
            )
        offsets = offsets // ID_TYPE.itemsize
        return np.insert(
            data.view(ID_TYPE), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


def _tokenize_documents(docs: DataFrame, encoder: TokenEncoder) -> DataFrame:
    """Run the first pass: compute each document's token ids and their start offset within the partition."""
    shared_encoder = share(docs.sparkSession, encoder)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_count = 0
        for batch in rebatch_by_text_bytes(batches, WORK_BATCH_BYTES):
            ids, offsets = shared_encoder.value(batch["text"])
            yield pa.record_batch(
                {
                    "partition": np.full(len(batch), partition_id, np.int32),
                    "doc_id": batch["doc_id"],
                    "local_start": token_count + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": pack_binary(ids, offsets),
                }
            )
            token_count += len(ids)

    schema = "partition int, doc_id bigint, local_start bigint, doc_tokens bigint, ids binary"
    return docs.selectExpr(*ID_AND_BYTES_EXPRS).mapInArrow(tokenize_partition, schema)


def pack_documents(
    docs: DataFrame, encoder: TokenEncoder, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece. Every sequence but the last is full.

    A piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, its ``offset`` in that sequence, and its token ``ids``.

    Tokens are materialized once, which fixes their partitioning and order. A prefix sum over the
    per-partition totals then gives each document its global offset, so tokens are never sorted.

    Null or empty text encodes to just the end id. Long texts span as many sequences as needed. Every row
    is packed, including duplicates and rows with a null id.
    """
    tokens = materialize(_tokenize_documents(docs, encoder))
    partition_totals = summarize(tokens, ["partition"], "sum(doc_tokens) AS total")
    partition_offsets = materialize(
        partition_totals.selectExpr(
            "partition", "sum(total) OVER (ORDER BY partition) - total AS base"
        )
    )
    seq_len = sequence_length
    itemsize = ID_TYPE.itemsize
    return (
        tokens.join(with_hash_join_hint(partition_offsets), "partition")
        .selectExpr("doc_id", "doc_tokens", "ids", "base + local_start AS first")
        .selectExpr(
            "*",
            f"explode(sequence(first DIV {seq_len}, (first + doc_tokens - 1) DIV {seq_len})) AS sequence_id",
        )
        .selectExpr("*", f"greatest(sequence_id * {seq_len} - first, 0) AS start")
        .selectExpr(
            "*",
            f"least((sequence_id + 1) * {seq_len} - first, doc_tokens) - start AS length",
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            f"(first + start) % {seq_len} AS offset",
            f"substring(ids, start * {itemsize} + 1, length * {itemsize}) AS ids",
        )
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``n_tokens``, token ``ids`` and piece ``boundaries``.

    A short sequence is padded to full length, unless its own length is a power of two.
    """
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_bytes = expr(
        f"IF(bit_count(n_tokens) = 1, n_tokens, {sequence_length}) * {ID_TYPE.itemsize}"
    )
    ids = expr("aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))")
    sorted_pieces_expr = (
        "array_sort(collect_list(struct(offset, doc_id, start, length, ids))) AS pieces"
    )
    return summarize(
        pieces, ["sequence_id"], "sum(length) AS n_tokens", sorted_pieces_expr
    ).select(
        "sequence_id",
        "n_tokens",
        rpad(ids, padded_bytes.cast("int"), padding).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )
