"""Suffix sorting within a single task, by iteratively refining groups of tied strings.

The *rank* of a string is the number of strings that sort before it, so equal strings share a rank.
"""

import numpy as np

from wardcast.llm.arrays import run_start_mask, run_start_indices

SENTINEL = 0


def _refine_ranks(
    rank: np.ndarray, tied: np.ndarray, key: np.ndarray, key_bits: int
) -> np.ndarray:
    """Break ties among the ``tied`` indices by ``key``, updating ``rank`` in place, and return those still tied."""
    sort_key = rank[tied] << key_bits | key
    order = np.argsort(sort_key)
    tied, sort_key = tied[order], sort_key[order]
    old_rank = sort_key >> key_bits
    is_group_start = run_start_mask(sort_key)
    rank[tied] = (
        old_rank
        + run_start_indices(is_group_start)
        - run_start_indices(run_start_mask(old_rank))
    )
    return tied[~(is_group_start & np.roll(is_group_start, -1))]


def compute_suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank every suffix, up to the next ``SENTINEL``, using prefix doubling (Manber and Myers, 1993).

    Symbols must be integers below 2^31, and the last one must be ``SENTINEL``.
    """
    sentinel_positions = np.flatnonzero(symbols == SENTINEL)
    next_sentinel = np.repeat(
        sentinel_positions, np.diff(sentinel_positions, prepend=-1)
    )
    rank = np.where(symbols == SENTINEL, 0, len(sentinel_positions))
    depth = 1
    tied = np.flatnonzero(symbols)
    tied = _refine_ranks(rank, tied, symbols[tied], 31)
    while len(tied := tied[tied + depth <= next_sentinel[tied]]):
        tied = _refine_ranks(rank, tied, rank[tied + depth], 31)
        depth *= 2
    return rank


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the non-empty suffixes in lexicographic order."""
    starts = np.flatnonzero(symbols)
    return starts[np.argsort(compute_suffix_ranks(symbols)[starts])]


def pack_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a big-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1, ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def compute_substring_ranks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Rank short substrings of ``data`` relative to each other, without copying them."""
    words = pack_uint64_windows(data)
    rank = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    # Each sort key packs the current rank, the next few bytes, and a three-bit count of those bytes.
    step = min((60 - len(starts).bit_length()) // 8, 7)
    depth = 0
    while len(tied := tied[starts[tied] + depth <= ends[tied]]):
        positions = starts[tied] + depth
        n_bytes = np.minimum(ends[tied] - positions, step)
        padding_bits = 8 * (step - n_bytes)
        prefix = (
            (words[positions] >> (64 - 8 * step)).view(np.int64)
            >> padding_bits
            << padding_bits
        )
        tied = _refine_ranks(rank, tied, prefix << 3 | n_bytes, 8 * step + 3)
        depth += step
    return rank


def find_first_occurrences(rank: np.ndarray) -> np.ndarray:
    """Return, for each string, the index of the first string with the same rank."""
    first_index = np.full(len(rank), len(rank))
    np.minimum.at(first_index, rank, np.arange(len(rank)))
    return first_index[rank]
