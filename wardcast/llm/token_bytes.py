"""A common interface to byte-level and SentencePiece tokenizers: encode text to token ids and map ids to bytes."""

import os
import re
from itertools import batched, chain
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardcast.llm.arrays import (
    to_bytes_list,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from wardcast.llm.packed_memo import PackedCache
from wardcast.llm.words import SPACE

# Bytes that a byte-level vocabulary maps to themselves. The n-th remaining byte maps to code point 256 + n.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Bytes that never start a UTF-8 whitespace character. A word separator is a space that is followed by one of
# these and not preceded by another space.
WORD_START_PATTERN = rb"[^\x00-\x20\xC2\xE1-\xE3]"
WORD_SEPARATOR_RE = re.compile(rb"(?<=[^ ]) (?=%b)" % WORD_START_PATTERN)
IS_WORD_START_BYTE = np.array(
    [bool(re.match(WORD_START_PATTERN, bytes([byte]))) for byte in range(256)]
)

# Tokenizer calls have a high fixed overhead, so uncached words are encoded in batches.
WORDS_PER_CALL = 64


class Vocabulary(Protocol):
    """A tokenizer that starts a new token at every word separator."""

    token_bytes: pa.Array

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text with a space prepended. Special tokens are treated as plain text."""


class ByteLevelVocabulary:
    """A byte-level tokenizer loaded from a ``tokenizers`` file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        codepoint_to_byte = dict(
            enumerate((byte for byte in range(256) if byte not in PRINTABLE_BYTES), 256)
        )
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.token_bytes = pa.array(
            token.translate(codepoint_to_byte).encode("latin-1", "replace")
            for token in tokens
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        """See ``Vocabulary.encode``."""
        # Spark already runs one task per core. encode_special_tokens is lost on serialization, so set it here.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer.encode_special_tokens = True
        return [
            self.tokenizer.encode_batch_fast([" " + text], add_special_tokens=False)[
                0
            ].ids
            for text in texts
        ]


class PieceVocabulary:
    """A SentencePiece model that adds the leading space itself."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.token_bytes = pa.array(
            map(self._bytes_of, range(self.model.get_piece_size()))
        )

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self.model.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self.model.is_byte(token_id)
            else piece.replace(PIECE_SPACE, " ").encode()
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        """See ``Vocabulary.encode``."""
        return list(map(self.model.encode, texts))


class JointEncoder:
    """Encodes texts with two vocabularies, splitting on word separators and caching the ids of each word.

    Ids from the second vocabulary are offset by ``first_b``, so a single array can hold the ids of both.
    ``decimals`` holds the decimal string for every id of either vocabulary.
    """

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.vocabularies = (a, b)
        self.first_b = len(a.token_bytes)
        self.token_lengths = np.concatenate(
            [pc.binary_length(vocabulary.token_bytes) for vocabulary in (a, b)]
        )
        self.decimals = pa.array(np.arange(max(self.first_b, len(b.token_bytes)))).cast(
            pa.string()
        )
        self._memo = PackedCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary texts and return the flattened token ids with per-text offsets.

        A text that does not round-trip through both vocabularies gets no ids.
        """
        data, offsets = unpack_binary(texts)
        prefixed = np.insert(data, offsets[:-1], SPACE)
        starts = offsets + np.arange(len(offsets))
        is_boundary = np.zeros(len(prefixed) + 1, dtype=bool)
        is_boundary[1:-2] = (
            (prefixed[1:-1] == SPACE)
            & (prefixed[:-2] != SPACE)
            & IS_WORD_START_BYTE.take(prefixed[2:])
        )
        is_boundary[starts] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary(
            prefixed[~is_boundary[:-1]], boundaries - np.arange(len(boundaries))
        )
        first_word = boundaries.searchsorted(starts)
        packed_ids, word_offsets = unpack_binary(self._memo(words))
        ids = packed_ids.view(np.uint32)
        n_ids = np.diff(word_offsets[first_word]) // 4
        is_lossless = np.minimum.reduceat(np.diff(word_offsets), first_word[:-1]) > 0
        return (
            ids if is_lossless.all() else ids[np.repeat(is_lossless, n_ids)]
        ), lengths_to_offsets(n_ids * is_lossless)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return each word's packed ids, or empty bytes if they do not decode back to the word.

        A word from the start or end of a text may be unsafe to join with others, and is then encoded separately.
        """
        if not words or words == [b""]:
            return words
        joinable = [
            bool(word) and IS_WORD_START_BYTE[word[0]] and word[-1] != SPACE
            for word in words
        ]
        if len(words) > 1 and not all(joinable):
            batch_results = iter(
                self._encode_words(
                    [word for word, can_join in zip(words, joinable) if can_join]
                )
            )
            return [
                next(batch_results) if can_join else self._encode_words([word])[0]
                for word, can_join in zip(words, joinable)
            ]

        joined_texts = [
            b" ".join(batch).decode(errors="replace")
            for batch in batched(words, WORDS_PER_CALL)
        ]
        expected = b" ".join([b"", *words])
        starts = lengths_to_offsets([len(word) + 1 for word in words])
        encodings = []
        for vocabulary, id_offset in zip(self.vocabularies, (0, self.first_b)):
            ids = np.fromiter(
                chain.from_iterable(vocabulary.encode(joined_texts)), np.uint32
            )
            decoded, offsets = unpack_binary(vocabulary.token_bytes.take(ids))
            if decoded.tobytes() != expected:
                mid = len(words) // 2
                return (
                    self._encode_words(words[:mid]) + self._encode_words(words[mid:])
                    if mid
                    else [b""]
                )
            encodings.append(pack_binary(ids + id_offset, offsets.searchsorted(starts)))
        return to_bytes_list(pc.binary_join_element_wise(*encodings, b""))
