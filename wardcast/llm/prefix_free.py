"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A rolling hash marks some byte strings as *triggers*. A *phrase* runs from the start of one trigger to the
end of the next, so no phrase suffix that is longer than a trigger is a prefix of another. Two suffixes
of the corpus can therefore be ordered by their phrase suffixes, with ties broken by the rest of the
parse. Repetitive text has few distinct phrases, and only their bytes need sorting.
"""

from typing import NamedTuple

import numpy as np

from wardcast.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges
from wardcast.llm.suffix_arrays import (
    pack_uint64_windows,
    find_first_occurrences,
    compute_substring_ranks,
    compute_suffix_ranks,
)

# The rolling hash reads this many bytes as a base-256 integer and mixes it with an odd multiplier.
ROLLING_HASH_BYTES = 8
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIN_WINDOW_BYTES = 2 * ROLLING_HASH_BYTES


def trigger_length(window_size: int) -> int:
    """Return the maximum trigger length such that every window contains a full trigger after its first byte."""
    return (window_size + ROLLING_HASH_BYTES) // 2


def find_triggers(data: np.ndarray, length: int) -> np.ndarray:
    """Return the start offsets of the ``length``-byte substrings whose first or last rolling hash is their minimum.

    Unlike a test on a single hash, this rule bounds the gap between triggers to ``length - ROLLING_HASH_BYTES``
    (closed syncmers; Edgar, 2021).
    """
    n_candidates = len(data) - length + 1
    span = length - ROLLING_HASH_BYTES
    if n_candidates <= 0:
        return np.empty(0, np.int64)
    hashes = (
        pack_uint64_windows(data)[: n_candidates + span] * HASH_MULTIPLIER >> 32
    ).astype(np.uint32)
    sliding_min, covered_span = hashes, 0
    while step := min(covered_span + 1, span - covered_span):
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        covered_span = covered_span + step
    return np.flatnonzero(
        (hashes[:n_candidates] == sliding_min) | (hashes[span:] == sliding_min)
    )


def _word_offsets(start: int, end: int) -> list[int]:
    """Return the offsets of the eight-byte reads that cover the byte range ``[start, end)``."""
    return [*range(start, end - 8, 8), end - 8]


def substring_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute non-negative 63-bit hashes of the ``length``-byte substrings at ``starts``. Requires ``length >= 8``."""
    words = pack_uint64_windows(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in _word_offsets(0, length):
        hashes = (hashes ^ words[starts + offset]) * HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return (hashes * HASH_MULTIPLIER >> 1).view(np.int64)


class Phrases(NamedTuple):
    """The phrases of a batch of texts, in order. ``n_windows`` counts the windows that start in a phrase before
    its closing trigger; each of those windows fully contains that trigger.
    """

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    n_windows: np.ndarray

    def where(self, mask: np.ndarray) -> "Phrases":
        """Return the phrases selected by ``mask``."""
        return Phrases(*(field[mask] for field in self))


def parse_phrases(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Phrases:
    """Split texts into phrases at their triggers. Each text's first and last phrases extend to its boundaries."""
    trigger_len = trigger_length(window_size)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[find_triggers(data, trigger_len)] = True
    tail_lengths = np.minimum(np.diff(offsets), trigger_len - 1)
    is_boundary[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    next_starts = boundaries[1:]
    text_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(boundaries.searchsorted(offsets))
    )
    text_ends = offsets[1:][text_indices]
    n_windows = np.maximum(
        np.minimum(next_starts, text_ends - window_size + 1) - starts, 0
    )
    return Phrases(
        text_indices,
        starts,
        np.minimum(next_starts + trigger_len, text_ends),
        n_windows,
    )


def sort_windows(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes of at least ``window_size`` bytes. Return their start offsets and a mask of those whose
    first ``window_size`` bytes differ from the previous suffix's. Suffixes do not cross text boundaries.
    """
    phrases = parse_phrases(data, offsets, window_size)
    trigger_len = trigger_length(window_size)
    phrase_rank = compute_substring_ranks(data, phrases.starts, phrases.ends)

    parse_positions = np.arange(len(phrase_rank)) + phrases.text
    parse = np.zeros(len(phrase_rank) + len(offsets), np.int64)
    parse[parse_positions] = phrase_rank + 1
    tail_rank = compute_suffix_ranks(parse)[parse_positions + 1]

    first_occurrences = find_first_occurrences(phrase_rank)
    n_suffixes = np.zeros(len(first_occurrences), np.int64)
    np.maximum.at(n_suffixes, first_occurrences, phrases.n_windows)
    dictionary_rank = compute_substring_ranks(
        data,
        concat_ranges(phrases.starts, n_suffixes),
        np.repeat(phrases.ends, n_suffixes),
    )
    head_rank = dictionary_rank[
        concat_ranges(
            lengths_to_offsets(n_suffixes)[first_occurrences], phrases.n_windows
        )
    ]

    order = np.argsort(head_rank << 31 | np.repeat(tail_rank, phrases.n_windows))
    starts = concat_ranges(phrases.starts, phrases.n_windows)[order]
    is_run_start = run_start_mask(head_rank[order])
    words = pack_uint64_windows(data)
    tie_indices = np.flatnonzero(~is_run_start)
    for offset in _word_offsets(trigger_len, window_size):
        is_run_start[tie_indices] |= (
            words[starts[tie_indices] + offset]
            != words[starts[tie_indices - 1] + offset]
        )
    return starts, is_run_start
