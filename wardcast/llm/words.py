"""Vectorized word tokenization, and memoization of expensive per-word computations."""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from wardcast.llm.arrays import (
    to_bytes_list,
    lengths_to_offsets,
    pack_binary,
    find_runs,
)

SPACE = ord(" ")
WHITESPACE = string.whitespace.encode()

# Memory budget of a cache, and the per-entry overhead on top of the word itself.
MAX_CACHE_BYTES = 64 << 20
CACHE_ENTRY_BYTES = 140


def alphabet(separators: bytes, lower: bool = True) -> bytes:
    """Build a ``bytes.translate`` table that maps the separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


def split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize binary texts using an ``alphabet`` table. Return the flat word array and each text's offset into it."""
    raw_texts = to_bytes_list(texts)
    chars = np.frombuffer(b" ".join(raw_texts).translate(translation_table), np.uint8)
    in_word = chars != SPACE
    starts, ends = find_runs(in_word)
    text_starts = lengths_to_offsets([len(text) + 1 for text in raw_texts])
    return pack_binary(
        chars[in_word], lengths_to_offsets(ends - starts)
    ), starts.searchsorted(text_starts)


class WordCache:
    """Memoizes a per-word function until the memory budget is used up.

    Frequent words tend to appear early, so they are the ones cached. Results never depend on the cache contents.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable], result_type: pa.DataType
    ):
        self.compute = compute
        self.result_type = result_type
        self.known, self.room = {}, MAX_CACHE_BYTES

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = to_bytes_list(encoded.dictionary)
        results = list(map(self.known.get, distinct_words))
        cache_misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            cache_misses, self.compute([distinct_words[i] for i in cache_misses])
        ):
            results[i] = result
            if self.room > 0:
                self.known[distinct_words[i]] = result
                self.room -= CACHE_ENTRY_BYTES + len(distinct_words[i])
        return pa.array(results, self.result_type).take(encoded.indices)
