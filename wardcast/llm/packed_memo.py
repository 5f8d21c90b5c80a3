"""Memoize binary results for up to a million words in packed buffers, with no Python object per entry."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardcast.llm.arrays import to_bytes_list, unpack_binary
from wardcast.llm.prefix_free import HASH_MULTIPLIER
from wardcast.llm.suffix_arrays import pack_uint64_windows


class _BytePool:
    """Append-only, fixed-capacity buffer that stores binary values contiguously."""

    def __init__(self, max_values: int, max_bytes: int):
        self.offsets = np.zeros(max_values + 1, np.int32)
        self.data = np.zeros(max_bytes, np.uint8)
        self.size = 0

    def values(self) -> pa.Array:
        return pa.Array.from_buffers(
            pa.binary(),
            self.size,
            [None, *map(pa.py_buffer, (self.offsets, self.data))],
        )

    def has_room(self, values: pa.Array) -> bool:
        required_bytes = int(self.offsets[self.size]) + len(unpack_binary(values)[0])
        return self.size + len(values) < len(self.offsets) and required_bytes <= len(
            self.data
        )

    def extend(self, values: pa.Array) -> None:
        (data, offsets), end = unpack_binary(values), self.offsets[self.size]
        (
            self.data[end : end + len(data)],
            self.offsets[self.size : self.size + len(offsets)],
        ) = (data, end + offsets)
        self.size += len(values)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word from its length and its first and last eight bytes."""
    data, offsets = unpack_binary(words)
    starts = offsets[:-1]
    lengths = np.diff(offsets).astype(np.uint64)
    chunks = pack_uint64_windows(data)
    hashes = lengths
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    for positions in (starts, np.maximum(offsets[1:] - 8, starts)):
        hashes = (
            hashes ^ hashes >> 29 ^ chunks[positions] >> excess_bits
        ) * HASH_MULTIPLIER
    return hashes


class PackedCache:
    """Direct-mapped cache for a function from words to bytes, using at most 28 bytes per slot.

    Each word hashes to one slot, and entries are never evicted because frequent words tend to appear early. Lookups
    compare the full word, so results do not depend on hash collisions or cache contents.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], list[bytes]], slot_bits: int = 21
    ):
        self.compute, self.slot_bits = compute, slot_bits

    @cached_property
    def _memory(self) -> tuple[np.ndarray, _BytePool, _BytePool]:
        """The slot table (-1 if empty), word pool and result pool. Allocated lazily, so they are never serialized."""
        n_slots = 1 << self.slot_bits
        return (
            np.full(n_slots, -1, np.int32),
            _BytePool(n_slots // 2, 4 * n_slots),
            _BytePool(n_slots // 2, 16 * n_slots),
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        (slot_table, cached_words, cached_results), encoded = (
            self._memory,
            words.dictionary_encode(),
        )
        distinct_words = encoded.dictionary
        slots = _hash_words(encoded.dictionary) >> 64 - self.slot_bits
        cache_indices = pa.array(entries := slot_table[slots], mask=entries < 0)
        is_hit = pc.equal(
            cached_words.values().take(cache_indices), distinct_words
        ).fill_null(False)
        miss_indices = np.flatnonzero(~is_hit.to_numpy(zero_copy_only=False))
        new_results = pa.array(
            self.compute(to_bytes_list(new_words := distinct_words.take(miss_indices))),
            pa.binary(),
        )

        result_indices = np.arange(len(distinct_words))
        result_indices[miss_indices] = len(distinct_words) + np.arange(
            len(miss_indices)
        )
        results = pa.concat_arrays(
            [cached_results.values().take(cache_indices), new_results]
        )
        self._remember(slots[miss_indices], new_words, new_results)
        return results.take(result_indices.take(encoded.indices))

    def _remember(self, slots: np.ndarray, words: pa.Array, results: pa.Array) -> None:
        slot_table, cached_words, cached_results = self._memory
        first_indices = np.unique(slots, return_index=True)[1]
        insert_indices = first_indices[slot_table[slots[first_indices]] < 0]
        words = words.take(insert_indices)
        results = results.take(insert_indices)
        if cached_words.has_room(words) and cached_results.has_room(results):
            slot_table[slots[insert_indices]] = cached_words.size + np.arange(
                len(insert_indices)
            )
            cached_words.extend(words)
            cached_results.extend(results)
