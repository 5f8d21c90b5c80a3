"""Gap-weighted subsequence kernels (Lodhi et al., 2002). A subsequence may skip any number of letters.

Word similarity uses subsequences of length three, where each skipped character multiplies the weight by DECAY.
Fuzzy matching of a landmark in a sentence uses the whole landmark word as the subsequence. Such a match can also
span spaces and punctuation, with a separate penalty for each type of gap (Cancedda et al., 2003).

Words are lowercase and UTF-16 encoded.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wardcast.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges
from wardcast.llm.sentences import MAX_WORD_LETTERS, SentenceBatch, GappedSpellings

DECAY = 0.6

# The normalised kernel is raised to this power to suppress similarity from only a few shared letters.
DEGREE = 3

# Match weight indexed by gap cost, equal to 1 at cost 2. Rounding to six decimals reaches 0, which bounds the table.
SPELLING_DECAY = 0.3
SPELLING_WEIGHTS = np.trim_zeros(np.round(SPELLING_DECAY ** np.arange(-2.0, 99), 6))

WORD_BATCH_SIZE = 1_024

# GAP_DECAY_MATRIX[i, j] is the decay weight for the gap between position j and a later position i.
_POSITION_OFFSETS = np.subtract.outer(*[np.arange(MAX_WORD_LETTERS + 2)] * 2)
GAP_DECAY_MATRIX = np.tril(DECAY ** (_POSITION_OFFSETS - 1.0), -1).astype(np.float32)


class SubsequenceCenters(NamedTuple):
    """Occurrences of one symbol as a subsequence center, with the weight of each symbol ``before`` and ``after`` it.

    The kernel of two words sums, over pairs of centers with the same symbol, the inner product of their ``before``
    vectors times that of their ``after`` vectors. This accounts for all gaps without enumerating subsequences.

    Rows are grouped into ``layers``: the first occurrence in each of the ``words``, then the second occurrence in
    those that have one, and so on. Words are sorted by descending occurrence count.
    """

    words: np.ndarray
    layers: list[int]
    before: np.ndarray
    after: np.ndarray

    def summed_by_word(self, rows: np.ndarray) -> np.ndarray:
        """Sum the per-center rows into one row per word, modifying ``rows`` in place."""
        for start, end in pairwise(self.layers):
            rows[: end - start] += rows[start:end]
        return rows[: len(self.words)]


def _build_subsequence_centers(
    words: Sequence[bytes], alphabet: np.ndarray
) -> dict[int, SubsequenceCenters]:
    """Build the centers for each symbol, normalised so that k(word, word) = 1. Words are zero-padded at both ends."""
    lengths = np.array([len(word) // 2 + 2 for word in words], np.int64)
    center_groups = []
    letters = np.frombuffer(bytes(4).join([b"", *words, b""]), np.uint16)[1:]
    starts = lengths_to_offsets(lengths)
    for length in set(lengths.tolist()) - {2}:
        indices = np.flatnonzero(lengths == length)
        decay = GAP_DECAY_MATRIX[:length, :length]
        padded, side_decays = letters[starts[indices] + np.arange(length)[:, None]], (
            decay[1:-1],
            decay.T[1:-1],
        )
        is_equal = (padded[:, None] == padded).astype(np.float32)
        gram_before, gram_after = (
            np.tensordot(side, side @ is_equal, 1) for side in side_decays
        )
        norms = np.sqrt(
            (gram_before * gram_after * is_equal[1:-1, 1:-1]).sum(axis=(0, 1))
        )
        one_hot = (padded[..., None] == alphabet).astype(np.float32)
        before, after = (np.tensordot(side, one_hot, 1) for side in side_decays)
        center_groups += zip(
            padded[1:-1], [indices] * length, before / norms[:, None], after
        )
    if not center_groups:
        return {}
    symbols, word_ids, before, after = map(np.concatenate, zip(*center_groups))
    order = np.lexsort([word_ids, symbols])
    counts = np.diff(
        np.flatnonzero(
            run_start_mask(word_ids[order]) | run_start_mask(symbols[order])
        ),
        append=len(order),
    )
    layer_ids = concat_ranges(np.zeros_like(counts), counts)
    layer_order = np.lexsort([-np.repeat(counts, counts), layer_ids, symbols[order]])
    centers = {}
    for group in np.split(
        layer_order, np.flatnonzero(run_start_mask(symbols[order]))[1:]
    ):
        indices = order[group]
        layers = np.bincount(layer_ids[group]).cumsum().tolist()
        centers[int(symbols[indices[0]])] = SubsequenceCenters(
            word_ids[indices[: layers[0]]],
            layers,
            before.take(indices, 0),
            after.take(indices, 0),
        )
    return centers


class _SubsequenceMatcher:
    """Matches words as subsequences of sentences, letter by letter. Each span is a column of (first, last) offsets."""

    def __init__(self, sentences: SentenceBatch):
        self.letters = sentences.letters
        self.costs = sentences.gap_costs
        self._places = {}
        boundaries = {
            "first": sentences.word_offsets[:-1],
            "last": sentences.word_offsets[1:] - 1,
        }
        self._edges = {
            boundary: (positions, self.letters[positions])
            for boundary, positions in boundaries.items()
        }

    def places(self, letter: int, boundary: str | None) -> np.ndarray:
        """Return the positions of a letter, optionally only where it is the 'first' or 'last' letter of a word."""
        if (letter, boundary) not in self._places:
            positions, letters = self._edges.get(boundary, (None, self.letters))
            self._places[letter, boundary] = (
                positions[letters == letter]
                if boundary
                else np.flatnonzero(letters == letter)
            )
        return self._places[letter, boundary]

    def gap_costs(self, spans: np.ndarray, prefix: np.ndarray) -> np.ndarray:
        """Return the gap cost of each span, excluding the cost of the matched letters in ``prefix``."""
        return (
            self.costs[spans[1]]
            - self.costs[spans[0]]
            - np.count_nonzero(np.diff(prefix))
        )

    def extended(
        self, spans: np.ndarray, prefix: np.ndarray, boundary: str | None = None
    ) -> np.ndarray:
        """Extend spans to the next occurrence of the last letter of ``prefix``, dropping any that decay to weight 0."""
        positions = self.places(prefix[-1], boundary)
        next_idx = positions.searchsorted(spans[1], "right")
        extended_spans = np.stack(
            [
                spans[0, next_idx < len(positions)],
                positions[next_idx[next_idx < len(positions)]],
            ]
        )
        return extended_spans.compress(
            self.gap_costs(extended_spans, prefix) < len(SPELLING_WEIGHTS), axis=1
        )


def find_landmark_spellings(
    sentences: SentenceBatch, landmarks: Sequence[bytes]
) -> GappedSpellings:
    """From each word start, find the shortest span that has a landmark as a subsequence and stops at a word end.

    Partial matches are cached across landmarks with a common prefix. Single-letter landmarks are skipped.
    """
    matcher, prefix_cache, matches = (
        _SubsequenceMatcher(sentences),
        {},
        [np.empty((3, 0), np.int64)],
    )
    for word, landmark_idx in sorted(
        (word, landmark_idx)
        for landmark_idx, word in enumerate(landmarks)
        if len(word) > 2
    ):
        letters, prefix_cache = np.frombuffer(word, np.uint16), {
            key: prefix_cache[key] for key in prefix_cache if word.startswith(key)
        }
        spans = np.tile(matcher.places(letters[0], "first"), (2, 1))
        for prefix in (letters[:length] for length in range(2, len(letters))):
            if prefix.tobytes() not in prefix_cache:
                prefix_cache[prefix.tobytes()] = matcher.extended(spans, prefix)
            spans = prefix_cache[prefix.tobytes()]
        spans = matcher.extended(spans, letters, "last")
        spans = spans[:, np.equal(*sentences.text_offsets.searchsorted(spans, "right"))]
        matches.append(
            [
                spans[0],
                np.full_like(spans[0], landmark_idx),
                matcher.gap_costs(spans, letters),
            ]
        )
    starts, landmark_idx, costs = np.hstack(matches)
    return GappedSpellings(
        sentences.reading_starts.searchsorted(starts, "right") - 1,
        landmark_idx,
        SPELLING_WEIGHTS[costs],
    )


class Landmarks:
    """A few hundred landmark words, indexed so that the kernel against all of them takes only a few matrix products."""

    def __init__(self, words: Sequence[bytes]):
        self.words = list(words)
        self.alphabet = np.unique(
            np.frombuffer(b"".join([bytes(2), *self.words]), np.uint16)
        )
        self.middles = _build_subsequence_centers(self.words, self.alphabet)
        self.columns = {}
        # Append a zero-weight center as a placeholder for landmarks that do not contain the symbol.
        for symbol, (words, layers, *sides) in self.middles.items():
            self.middles[symbol] = SubsequenceCenters(
                words, layers, *(np.pad(side, ((0, 1), (0, 0))) for side in sides)
            )
            self.columns[symbol] = np.full(len(self.words), layers[-1])
            self.columns[symbol][words] = np.arange(len(words))

    def kernel_blocks(self, words: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the words-by-landmarks kernel matrix in blocks of up to WORD_BATCH_SIZE rows."""
        for start in range(0, len(words), WORD_BATCH_SIZE):
            batch = words[start : start + WORD_BATCH_SIZE]
            cosine = np.zeros((len(batch), len(self.words)), np.float32)
            for symbol, word_centers in _build_subsequence_centers(
                batch, self.alphabet
            ).items():
                if landmark_centers := self.middles.get(symbol):
                    products = word_centers.before @ landmark_centers.before.T
                    products *= word_centers.after @ landmark_centers.after.T
                    landmark_centers.summed_by_word(
                        (sums := word_centers.summed_by_word(products)).T
                    )
                    cosine[word_centers.words] += sums.take(
                        self.columns[symbol], axis=1
                    )
            yield cosine * cosine ** (DEGREE - 1)

    def kernel(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the full words-by-landmarks kernel matrix."""
        return np.vstack(
            [np.empty((0, len(self.words)), np.float32), *self.kernel_blocks(words)]
        )

    def expansion(self, words: Sequence[bytes], coefficients: np.ndarray) -> np.ndarray:
        """Return each word's kernel expansion: the sum of its landmark kernel values weighted by ``coefficients``."""
        sums = (
            np.einsum("ij,j->i", block, coefficients)
            for block in self.kernel_blocks(words)
        )
        return np.concatenate([np.empty(0), *sums])

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix that maps kernel rows to Nystroem features (Williams and Seeger, 2001)."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        is_significant = eigenvalues > 1e-4
        return (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)
