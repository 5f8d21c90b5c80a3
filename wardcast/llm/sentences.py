"""Tokenize texts into letters, words and sentences, and build the sliding word windows used to score sentences."""

import unicodedata
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from wardcast.llm.arrays import (
    to_bytes_list,
    run_start_mask,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    find_runs,
)

# Longer sentences are scored with a sliding window of this many words.
WINDOW_WORDS = 16

# Longer words are split into chunks of this many letters, with 50% overlap.
MAX_WORD_LETTERS = 24

# Letters, marks and digits in the Basic Multilingual Plane are word characters. Everything else is a delimiter.
IS_LETTER = np.array(
    [unicodedata.category(chr(unit))[0] in "LMN" for unit in range(2**16)]
)
SENTENCE_ENDS = (". ", "! ", "? ")

# Gap penalty for a subsequence that crosses a word boundary. Skipping a letter costs 1.
WORD_GAP = 2


class SentenceBatch(NamedTuple):
    """A batch of texts stored as one flat array of lowercase UTF-16 ``letters``, with word and text offsets.

    Consecutive single-letter words are merged into one token. ``reading`` holds the resulting tokens, and
    ``reading_starts`` their offsets into ``letters``. ``sentence_offsets`` indexes into these tokens.
    """

    letters: np.ndarray
    word_offsets: np.ndarray
    text_offsets: np.ndarray
    gap_costs: np.ndarray
    reading: pa.Array
    reading_starts: np.ndarray
    sentence_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize binary texts. ``gap_costs`` is the cumulative cost of skipping letters; repeated letters cost 0."""
        normalized = []
        for text in (
            text.decode(errors="replace").lower() for text in to_bytes_list(texts)
        ):
            for terminator in SENTENCE_ENDS:
                text = text.replace(terminator, "\n")
            normalized.append(f"{text}\n".encode("utf-16-le"))
        code_units = np.frombuffer(b"".join(normalized), np.uint16)
        starts, ends = find_runs(in_word := IS_LETTER.take(code_units))
        letters = code_units[in_word]
        word_offsets = lengths_to_offsets(ends - starts)
        text_offsets = word_offsets[
            starts.searchsorted(
                lengths_to_offsets([len(text) // 2 for text in normalized])
            )
        ]
        line_offsets = word_offsets[
            starts.searchsorted(np.append(0, np.flatnonzero(code_units == ord("\n"))))
        ]

        is_boundary = np.ones(len(word_offsets), dtype=bool)
        is_boundary[1:-1] = word_offsets[2:] - word_offsets[:-2] > 2
        is_boundary[word_offsets.searchsorted(text_offsets)] = True
        boundaries = word_offsets[is_boundary]
        costs = run_start_mask(letters).astype(np.int32)
        costs[boundaries[:-1]] = 1 + WORD_GAP

        stride = MAX_WORD_LETTERS // 2
        n_chunks = np.maximum((np.diff(boundaries) - 1) // stride, 1)
        token_starts = concat_ranges(boundaries[:-1], n_chunks, stride)
        lengths = np.minimum(
            np.repeat(boundaries[1:], n_chunks) - token_starts, MAX_WORD_LETTERS
        )
        tokens = pack_binary(
            letters.take(concat_ranges(token_starts, lengths)),
            lengths_to_offsets(lengths),
        )
        sentence_offsets = token_starts.searchsorted(
            line_offsets[run_start_mask(line_offsets)]
        )
        return cls(
            letters,
            word_offsets,
            text_offsets,
            costs.cumsum(dtype=np.int32),
            tokens,
            token_starts,
            sentence_offsets,
        )


class GappedSpellings(NamedTuple):
    """Gapped landmark matches as parallel arrays: starting ``word`` index, ``landmark`` index and ``weight``."""

    word: np.ndarray
    landmark: np.ndarray
    weight: np.ndarray


class WordWindows(NamedTuple):
    """Sliding windows over words encoded as ``codes`` into a ``vocabulary``. Windows are indexed by their first word.

    A word belongs to the window starting at it and to those starting up to ``reach`` words earlier. ``novelty`` counts
    the earlier windows in which it is the first occurrence of that word. ``opens`` marks words that start a window.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    reach: np.ndarray
    novelty: np.ndarray
    opens: np.ndarray
    spelled: GappedSpellings
    text_offsets: np.ndarray

    @classmethod
    def of(cls, sentences: SentenceBatch, spellings: GappedSpellings) -> Self:
        """Build the sliding windows for a batch of sentences."""
        encoded = sentences.reading.dictionary_encode()
        lengths = np.diff(sentences.sentence_offsets)
        codes = encoded.indices.to_numpy()
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        reach = np.minimum(positions, WINDOW_WORDS - 1).astype(np.int8)
        novelty = reach.copy()
        for lag in range(1, WINDOW_WORDS):
            np.minimum(
                novelty[lag:],
                lag - 1,
                out=novelty[lag:],
                where=codes[lag:] == codes[:-lag],
            )
        is_window_start = positions <= np.repeat(
            np.maximum(lengths - WINDOW_WORDS, 0), lengths
        )
        text_offsets = sentences.reading_starts.searchsorted(sentences.text_offsets)
        return cls(
            encoded.dictionary,
            codes,
            reach,
            novelty,
            is_window_start,
            spellings,
            text_offsets,
        )

    @classmethod
    def joined(cls, batches: list[Self]) -> Self:
        """Concatenate batches of windows, re-encoding their words with a shared vocabulary."""
        merged = pa.concat_arrays(
            [batch.vocabulary for batch in batches]
        ).dictionary_encode()
        code_maps = np.split(
            merged.indices.to_numpy(),
            lengths_to_offsets([len(batch.vocabulary) for batch in batches])[1:],
        )
        word_arrays = (
            (code_map[batch.codes], batch.reach, batch.novelty, batch.opens)
            for batch, code_map in zip(batches, code_maps)
        )
        offsets = lengths_to_offsets([len(batch.codes) for batch in batches])
        spellings = (
            batch.spelled._replace(word=batch.spelled.word + offset)
            for batch, offset in zip(batches, offsets)
        )
        return cls(
            merged.dictionary,
            *map(np.concatenate, zip(*word_arrays)),
            GappedSpellings(*map(np.concatenate, zip(*spellings))),
            lengths_to_offsets(
                np.concatenate([np.diff(batch.text_offsets) for batch in batches])
            ),
        )

    def sums(self, word_scores: np.ndarray, landmark_scores: np.ndarray) -> np.ndarray:
        """Sum the scores of each window's distinct words and weighted landmark matches; -inf where no window starts.

        Scores are rounded to multiples of 2^-30 so that results do not depend on the other texts in the batch.
        """
        (word, landmark, weight), deltas = self.spelled, np.zeros(len(self.codes) + 1)
        word_terms = np.rint(word_scores * 2**30)[self.codes]
        spelling_terms = np.rint(landmark_scores[landmark] * weight * 2**30)
        deltas[1:] -= word_terms
        np.add.at(
            deltas,
            np.arange(len(word_terms), dtype=np.int32) - self.novelty,
            word_terms,
        )
        np.subtract.at(deltas, word + 1, spelling_terms)
        np.add.at(deltas, word - self.reach[word], spelling_terms)
        sums = np.divide(deltas.cumsum(out=deltas), 2**30, out=deltas)[:-1]
        sums[~self.opens] = -np.inf
        return sums
