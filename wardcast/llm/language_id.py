"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into phrases, each the longest match in a language's reference text plus one
more byte. A phrase costs the bits needed to encode a position in the reference and that literal byte,
so the total estimates the text's cross-entropy. The language with the lowest cost is predicted.
"""

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, lower, when

from wardcast.llm.arrays import (
    split_offsets,
    lengths_to_offsets,
    slice_by_text_bytes,
    unpack_binary,
)
from wardcast.llm.corpus import WORK_BATCH_BYTES, share
from wardcast.llm.sampling import TEXT_KEY_EXPRS, sample_texts
from wardcast.llm.words import SPACE, alphabet

UNDETERMINED_LANG = "und"

# Reference sample limits, per language and in total. An automaton is about 14 times the size of its sample.
MAX_REFERENCE_BYTES = 256 << 10
MAX_TOTAL_REFERENCE_BYTES = 8 << 20
MAX_REFERENCE_DOCUMENTS = 2_000

# Texts are split into chunks that are parsed in vectorized batches, each chunk after a warm-up on the preceding bytes.
CHUNK_BYTES = 512
WARMUP_BYTES = 128
CHUNKS_PER_BATCH = 8_192

LETTER_TABLE = np.frombuffer(
    alphabet(bytes(set(range(128)) - set(string.ascii_letters.encode()))), np.uint8
)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of non-letter ASCII characters into one space, and return the flat bytes and offsets."""
    data, offsets = unpack_binary(texts)
    data = LETTER_TABLE[data]
    is_extra_space = np.zeros(len(data) + 1, dtype=bool)
    is_extra_space[1 : len(data)] = (data[1:] == SPACE) & (data[:-1] == SPACE)
    is_extra_space[offsets] = False
    return data[~is_extra_space[:-1]], offsets - np.flatnonzero(
        is_extra_space
    ).searchsorted(offsets)


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return the per-state transitions of the suffix automaton that recognizes exactly the substrings of ``text``
    (Blumer et al., 1985). State 0 is the initial state.
    """
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    return transitions


def build_transition_table(transitions: list[dict[int, int]]) -> np.ndarray:
    """Pack the sparse per-state transitions into one array using row displacement compression.

    A state is identified by its row offset. The cell at ``offset + byte`` holds ``next_state * 256 + byte``;
    a cell with a different low byte belongs to another row.
    """
    row_offsets, offset, occupied_mask = [], -1, 0
    for row in transitions:
        row_mask = sum(1 << byte for byte in row)
        offset = offset + 1
        occupied_mask = occupied_mask >> 1
        while occupied_mask & row_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        row_offsets.append(offset)
        occupied_mask |= row_mask
    table = np.zeros(offset + 256, np.uint32 if offset < 2**24 else np.int64)
    for row_offset, row in zip(row_offsets, transitions):
        for byte, target in row.items():
            table[row_offset + byte] = row_offsets[target] << 8 | byte
    return table


def _parse_chunks(
    table: np.ndarray, states: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance every chunk by one byte per column, and return the final states and the matched byte counts."""
    n_matched = np.zeros(len(states), np.int16)
    for column in columns:
        cells = table.take(states + column)
        is_match = cells.astype(np.uint8) == column
        states = (cells >> 8) * is_match
        n_matched += is_match
    return states, n_matched


def _parse_chunk(table: memoryview, state: int, chunk: bytes) -> tuple[int, int]:
    n_matched = 0
    for byte in chunk:
        next_state, label = divmod(table[state + byte], 256)
        state, n_matched = (
            (next_state, n_matched + 1) if label == byte else (0, n_matched)
        )
    return state, n_matched


def count_phrases(
    tables: list[np.ndarray], data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the phrases (longest matches ended by a mismatching byte) for each automaton and text.

    Chunks are parsed speculatively. Two parses of the same bytes converge quickly, so the warm-up almost always
    predicts the end state of the previous chunk. On a misprediction, the chunk is reparsed from the correct state,
    so the counts equal those of a sequential parse of each text.
    """
    chunk_offsets = split_offsets(offsets, CHUNK_BYTES)
    starts = chunk_offsets[:-1]
    lengths = np.diff(chunk_offsets)
    is_continuation = ~np.isin(chunk_offsets, offsets)
    # Byte 1 never occurs in a reference text, so the padding never matches.
    padded = np.pad(data, (WARMUP_BYTES, CHUNK_BYTES), constant_values=1)
    start_states, end_states, n_matched = np.zeros(
        (3, len(tables), len(starts)), np.int64
    )
    for batch in (
        slice(i, i + CHUNKS_PER_BATCH) for i in range(0, len(starts), CHUNKS_PER_BATCH)
    ):
        windows = sliding_window_view(padded, WARMUP_BYTES + CHUNK_BYTES)[starts[batch]]
        windows[np.arange(-WARMUP_BYTES, CHUNK_BYTES) >= lengths[batch, None]] = 1
        warmup, columns = np.split(np.ascontiguousarray(windows.T), [WARMUP_BYTES])
        for lang_idx, table in enumerate(tables):
            start_states[lang_idx, batch] = predicted = (
                _parse_chunks(table, np.zeros(len(windows), table.dtype), warmup)[0]
                * is_continuation[:-1][batch]
            )
            end_states[lang_idx, batch], n_matched[lang_idx, batch] = _parse_chunks(
                table, predicted, columns
            )

    for lang_idx, chunk_idx in np.argwhere(
        (start_states != np.roll(end_states, 1, axis=1)) & is_continuation[:-1]
    ):
        while is_continuation[chunk_idx] and start_states[lang_idx, chunk_idx] != (
            state := int(end_states[lang_idx, chunk_idx - 1])
        ):
            chunk = data[
                chunk_offsets[chunk_idx] : chunk_offsets[chunk_idx + 1]
            ].tobytes()
            end_states[lang_idx, chunk_idx], n_matched[lang_idx, chunk_idx] = (
                _parse_chunk(memoryview(tables[lang_idx]), state, chunk)
            )
            start_states[lang_idx, chunk_idx], chunk_idx = state, chunk_idx + 1
    return np.array(
        [
            np.diff(lengths_to_offsets(row)[chunk_offsets.searchsorted(offsets)])
            for row in lengths - n_matched
        ]
    )


class LanguageModel(NamedTuple):
    """Per-language transition table, cost in bits per phrase, and negative log prior in bits."""

    languages: list[str]
    tables: list[np.ndarray]
    phrase_bits: np.ndarray
    prior_bits: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the lowest-cost ``language`` and a confidence ``score`` for each lowercased binary text."""
        phrase_counts = count_phrases(self.tables, *_normalize_texts(texts))
        cost_bits = phrase_counts * self.phrase_bits[:, None] + self.prior_bits[:, None]
        margin_in_phrases = (
            cost_bits - cost_bits.min(axis=0)
        ) / self.phrase_bits.mean()
        # The standard deviation of a phrase count is roughly its square root.
        score = 1 / np.exp(
            -2 * margin_in_phrases / np.sqrt(phrase_counts.min(axis=0) + 1)
        ).sum(axis=0)
        language = pa.array(self.languages, pa.string()).take(cost_bits.argmin(axis=0))
        return pa.StructArray.from_arrays([language, score], ["language", "score"])


def fit_language_model(
    labelled_docs: DataFrame,
    max_documents: int = MAX_REFERENCE_DOCUMENTS,
    max_bytes: int = MAX_REFERENCE_BYTES,
    max_total_bytes: int = MAX_TOTAL_REFERENCE_BYTES,
) -> LanguageModel:
    """Build one automaton per ``lang`` value, each from a sample of up to ``max_documents`` and ``max_bytes``.

    With many languages, ``max_total_bytes`` is split evenly between them. Sampled texts are never truncated; if all of
    a language's texts exceed the limit, its shortest is used. Rows with a null language or a null or empty text are
    ignored, and duplicate texts count once.
    """
    keys = labelled_docs.selectExpr("lang AS label", *TEXT_KEY_EXPRS)
    sample = sample_texts(
        labelled_docs, keys, max_documents, max_bytes, max_total_bytes
    )

    def build_automaton(group: pa.Table) -> pa.Table:
        reference = _normalize_texts(
            group.sort_by("text_hash")["text"].combine_chunks()
        )[0].tobytes()
        table = build_transition_table(build_suffix_automaton(reference))
        serialized = {"moves": [table.tobytes()], "cell_type": [table.dtype.name]}
        return pa.table(
            {"label": group["label"][:1], "n_bytes": [len(reference)], **serialized}
        )

    references = sample.rows.selectExpr(
        "label", "text_hash", "CAST(lower(text) || ' ' AS BINARY) AS text"
    )
    by_language = references.repartition(
        max(len(sample.population), 1), "label"
    ).groupBy("label")
    schema = "label string, n_bytes bigint, moves binary, cell_type string"
    automata = sorted(by_language.applyInArrow(build_automaton, schema).collect())
    total_docs = sum(sample.population.values())
    return LanguageModel(
        [row.label for row in automata],
        [np.frombuffer(row.moves, row.cell_type) for row in automata],
        np.array([math.log2(row.n_bytes) + 8 for row in automata]),
        np.array(
            [math.log2(total_docs / sample.population[row.label]) for row in automata]
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1, both computed only from each document's full text.

    Texts that are null or contain no letters get 'und' and 0, as do all texts if the model has no languages.
    Ties are broken alphabetically by language. Duplicate rows and null ids are preserved.
    """
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED_LANG), "score": lit(0.0)}
        )
    model_bc = share(docs.sparkSession, model)

    @arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model_bc.value.predict(texts[batch])
                for batch in slice_by_text_bytes(texts, WORK_BATCH_BYTES)
            ]
        )

    prediction = predict(lower("text").cast("binary"))
    has_letter = col("text").rlike(r"\p{L}")
    return docs.withColumns(
        {
            "lang_pred": when(has_letter, prediction["language"]).otherwise(
                UNDETERMINED_LANG
            ),
            "score": when(has_letter, prediction["score"]).otherwise(0.0),
        }
    )
