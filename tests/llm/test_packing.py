"""Test that reassembling packed pieces reproduces the tokenizer's token IDs exactly."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import make_documents, edge_case_rows, random_text
from wardcast.llm.packing import TokenEncoder, assemble_sequences, pack_documents
from wardcast.llm.queries import load_production_encoder, with_checksums

EDGE_CASE_TEXT = "It's ΟΔΟΣ İ e\u0301 \u0301x\u00a0y\u2028z\x1c<|endoftext|>a <|startoftext|> 12'll\r\n\x00 世界"


def unpack_token_ids(piece) -> list[int]:
    return np.frombuffer(piece.ids, "<u4").tolist()


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_sequences_equal_concatenated_documents(spark, name, by_word):
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(n, random_text(rng, rng.randrange(60))) for n in range(40)]
    rows += edge_case_rows(EDGE_CASE_TEXT) + [(50, random_text(rng, 9000))]
    pieces_df = with_checksums(
        pack_documents(make_documents(spark, rows), TokenEncoder(path, 2, by_word), 64)
    )

    position, reassembled = 0, []
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 64
        ) and 0 < piece.length <= 64 - piece.offset
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        if piece.start == 0:
            reassembled.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reassembled[-1][0],
            len(reassembled[-1][2]),
        )
        reassembled[-1][2].extend(unpack_token_ids(piece))
        position += piece.length
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in rows
    ]
    assert sorted(reassembled, key=repr) == sorted(
        ((doc_id, len(ids), ids) for doc_id, ids in expected), key=repr
    )


@pytest.mark.parametrize(
    ("n_documents", "last"), [(11, [2, 2, 2, 9, 9, 9, 9, 9]), (12, [2, 2, 2, 2])]
)
def test_pads_only_last_sequence_unless_its_length_is_power_of_two(
    spark, n_documents, last
):
    pieces_df = pack_documents(
        make_documents(spark, [(n, "") for n in range(n_documents)]),
        load_production_encoder(),
        8,
    )
    full_sequence, last_sequence = (
        assemble_sequences(pieces_df, 8, pad_id=9).orderBy("sequence_id").collect()
    )
    assert (unpack_token_ids(full_sequence), unpack_token_ids(last_sequence)) == (
        [2] * 8,
        last,
    )
    assert [
        (boundary.offset, boundary.length) for boundary in full_sequence.boundaries
    ] == [(n, 1) for n in range(8)]


@pytest.mark.parametrize("text", [EDGE_CASE_TEXT, "a \x01 b\x01 c", "\u00a0 a \u3000"])
def test_batched_word_encoding_matches_tokenizer_even_with_separator_in_text(text):
    encoder = load_production_encoder()
    ids, _ = encoder(pa.array([text.encode()]))
    assert ids.tolist() == encoder.tokenizer.encode(
        text, add_special_tokens=False
    ).ids + [2]


def test_packs_text_exceeding_batch_size_without_truncation(spark):
    encoder = load_production_encoder()
    chunk = f"{random_text(random.Random(2), 1_000)} "
    expected_ids = encoder.tokenizer.encode(
        chunk, add_special_tokens=False
    ).ids * 1_000 + [2]
    pieces = (
        pack_documents(make_documents(spark, [(1, chunk * 1_000)]), encoder)
        .orderBy("start")
        .collect()
    )
    assert (
        b"".join(piece.ids for piece in pieces)
        == np.array(expected_ids, "<u4").tobytes()
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(make_documents(spark, []), load_production_encoder())
        ).count()
        == 0
    )
