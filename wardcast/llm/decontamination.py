"""Benchmark decontamination: find benchmark passages in training documents using a suffix array per corpus shard.

Each task builds a word-level suffix array over a few megabytes of documents at a time and binary-searches
it for every benchmark suffix. The search does not shuffle the corpus.
"""

import math
import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardcast.llm.arrays import (
    run_start_mask,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    slice_by_size,
    to_struct_list_array,
    rebatch_by_text_bytes,
)
from wardcast.llm.corpus import (
    with_hash_join_hint,
    join_findings,
    select_keyed_bytes,
    share,
)
from wardcast.llm.suffix_arrays import SENTINEL, build_suffix_array
from wardcast.llm.words import alphabet, split_words
from wardcast.sources.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SHARD_BYTES = 4 << 20

# Larger benchmarks are split into blocks of about this size, each requiring a separate scan of the corpus.
BENCHMARK_BLOCK_BYTES = 16 << 20

# Word characters are digits, ASCII letters and all non-ASCII characters.
WORD_ALPHABET = alphabet(
    bytes(set(range(128)) - set((string.ascii_letters + string.digits).encode()))
)
ITEM_END = -1


def _encode_symbols(
    codes: pa.Array, offsets: np.ndarray, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 1-based word ids (SENTINEL if unknown) with ``terminator`` after each text, and the updated offsets."""
    word_ids = codes.fill_null(SENTINEL - 1).to_numpy() + 1
    return np.insert(word_ids, offsets[1:], terminator), offsets + np.arange(
        len(offsets)
    )


class BenchmarkIndex(NamedTuple):
    """Benchmark items encoded as word ids, with each window's start position (``suffixes``) and length (``widths``)."""

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray
    suffixes: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Self:
        """Build the index from a table with ``item_id`` and binary ``text`` columns."""
        words, word_offsets = split_words(items["text"].combine_chunks(), WORD_ALPHABET)
        encoded = words.dictionary_encode()
        n_words = np.diff(word_offsets)
        symbols, offsets = _encode_symbols(encoded.indices, word_offsets, ITEM_END)
        widths = np.clip(n_words, 1, window)
        n_windows = n_words - widths + 1
        suffixes = concat_ranges(offsets[:-1], n_windows)
        item_ids = items["item_id"].combine_chunks()
        return cls(
            item_ids,
            encoded.dictionary,
            symbols,
            offsets,
            suffixes,
            np.repeat(widths, n_windows),
        )


class ShardIndex:
    """Suffix array over a shard of documents. A match cannot span a word outside the benchmark vocabulary,
    so suffixes are sorted only up to the first such word.
    """

    def __init__(self, texts: pa.Array, benchmark: BenchmarkIndex):
        words, word_offsets = split_words(texts, WORD_ALPHABET)
        self.benchmark = benchmark
        self.n_words = np.diff(word_offsets)
        self.symbols, self.offsets = _encode_symbols(
            pc.index_in(words, benchmark.vocabulary), word_offsets, SENTINEL
        )
        self.suffixes = build_suffix_array(self.symbols)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, word_ids: np.ndarray
    ) -> np.ndarray:
        """Binary-search each suffix array range for the first suffix whose word at ``depth`` is at least ``word_ids``."""
        low, high = low.copy(), high.copy()
        active = np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            mid = (low[active] + high[active]) // 2
            is_less = self.symbols[self.suffixes[mid] + depth] < word_ids[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
        return low

    def _window_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range that matches each benchmark window, narrowing it one word at a time."""
        benchmark = self.benchmark
        low = np.zeros(len(benchmark.suffixes), np.int64)
        high = np.full(len(benchmark.suffixes), len(self.suffixes))
        active = np.arange(len(benchmark.suffixes))
        depth = 0
        while len(
            active := active[
                (low[active] < high[active]) & (benchmark.widths[active] > depth)
            ]
        ):
            word_ids = benchmark.symbols[benchmark.suffixes[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, word_ids)
            high[active] = self._bisect(low[active], high[active], depth, word_ids + 1)
            depth += 1
        return low, high

    def maximal_matches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the shard positions, benchmark positions and lengths of maximal exact matches, in batches."""
        benchmark = self.benchmark
        low, high = self._window_ranges()
        for batch in slice_by_size(high - low, len(self.symbols)):
            counts = high[batch] - low[batch]
            shard_pos = self.suffixes[concat_ranges(low[batch], counts)]
            bench_pos = np.repeat(benchmark.suffixes[batch], counts)
            is_left_maximal = (
                self.symbols[shard_pos - 1] != benchmark.symbols[bench_pos - 1]
            )
            shard_pos = shard_pos[is_left_maximal]
            bench_pos = bench_pos[is_left_maximal]
            lengths = np.zeros(len(shard_pos), np.int64)
            active = np.arange(len(shard_pos))
            depth = 0
            while len(
                active := active[
                    self.symbols[shard_pos[active] + depth]
                    == benchmark.symbols[bench_pos[active] + depth]
                ]
            ):
                depth += 1
                lengths[active] = depth
            yield shard_pos, bench_pos, lengths

    def findings(self) -> dict[str, pa.Array]:
        """Return each document's ``n_words``, matched word ``spans``, and longest match per benchmark item."""
        benchmark = self.benchmark
        doc_idx_by_pos = lengths_to_parent_indices(np.diff(self.offsets))
        match_ends = np.zeros(len(self.symbols), np.int64)
        longest = np.empty((5, 0), np.int64)
        for shard_pos, bench_pos, lengths in self.maximal_matches():
            np.maximum.at(match_ends, shard_pos, shard_pos + lengths)
            item_idx = benchmark.offsets.searchsorted(bench_pos, "right") - 1
            longest = np.hstack(
                [
                    longest,
                    [
                        doc_idx_by_pos[shard_pos],
                        item_idx,
                        -lengths,
                        shard_pos,
                        bench_pos,
                    ],
                ]
            )
            longest = longest[:, np.lexsort(longest[::-1])]
            longest = longest[
                :, run_start_mask(longest[0]) | run_start_mask(longest[1])
            ]
        doc_idx, item_idx, negated_lengths, shard_pos, bench_pos = longest
        starts, ends = find_runs(
            np.maximum.accumulate(match_ends) > np.arange(len(self.symbols))
        )
        doc_offsets = self.offsets[doc_idx_by_pos[starts]]
        return {
            "n_words": pa.array(self.n_words),
            "spans": to_struct_list_array(
                starts.searchsorted(self.offsets),
                start=starts - doc_offsets,
                end=ends - doc_offsets,
            ),
            "matches": to_struct_list_array(
                doc_idx.searchsorted(np.arange(len(self.offsets))),
                item_id=benchmark.item_ids.take(item_idx),
                length=-negated_lengths,
                doc_start=shard_pos - self.offsets[doc_idx],
                item_start=bench_pos - benchmark.offsets[item_idx],
            ),
        }


def _search_block(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Search every document for matches against one block of the benchmark."""
    index_bc = share(docs.sparkSession, BenchmarkIndex.of(items.toArrow(), window))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, SHARD_BYTES):
            findings = ShardIndex(batch["text"], index_bc.value).findings()
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], **findings}
            )

    schema = f"""
        doc_id bigint, text_hash bigint, n_words bigint, spans array<struct<start bigint, end bigint>>,
        matches array<struct<
            item_id {dict(items.dtypes)["item_id"]}, length bigint, doc_start bigint, item_start bigint>>"""
    results = select_keyed_bytes(docs).mapInArrow(search_partition, schema)
    return results.selectExpr(
        "struct(doc_id, text_hash) AS row_key", "n_words", "spans", "matches"
    )


def _merge_findings(found: DataFrame, more: DataFrame) -> DataFrame:
    hits = more.where("size(spans) > 0").selectExpr(
        "row_key", "spans AS more_spans", "matches AS more_matches"
    )
    return found.join(
        with_hash_join_hint(materialize(hits.dropDuplicates(["row_key"]))),
        "row_key",
        "left",
    ).selectExpr(
        "row_key",
        "n_words",
        "concat(spans, coalesce(more_spans, array())) AS spans",
        "concat(matches, coalesce(more_matches, array())) AS matches",
    )


def _flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_hit_percent: int,
    block_bytes: int,
) -> DataFrame:
    items = (
        benchmark.where("text IS NOT NULL")
        .selectExpr("item_id", "CAST(text AS BINARY) AS text")
        .distinct()
    )
    n_blocks = math.ceil(
        (items.selectExpr("sum(length(text) + 16)").first()[0] or 1) / block_bytes
    )
    blocks = (
        items.where(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}")
        for block_id in range(n_blocks)
    )
    hit_count_expr = """aggregate(
        array_sort(spans),
        struct(0L AS words, 0L AS end),
        (seen, span) -> struct(
            seen.words + greatest(span.end - greatest(span.start, seen.end), 0) AS words,
            greatest(span.end, seen.end) AS end),
        seen -> seen.words)"""
    return (
        reduce(
            _merge_findings, (_search_block(docs, block, window) for block in blocks)
        )
        .selectExpr(
            "row_key",
            "n_words",
            f"{hit_count_expr} AS n_hit",
            "array_sort(matches) AS matches",
        )
        .selectExpr(
            "*",
            f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words AS contaminated",
        )
    )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``matches`` and ``contaminated`` for every row.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are compared with A-Z lowercased and ASCII
    punctuation ignored. A window is an n-gram of ``window`` words from an item, or the whole item if it is shorter.
    A word is a hit if it is covered by a matching window, and a document is contaminated if it has hits and they
    make up at least ``min_hit_percent`` of its words. ``matches`` holds the longest exact match for each matching
    item, with ties going to the earliest: ``item_id``, ``length``, ``doc_start`` and ``item_start``. Lengths and
    0-based positions are measured in words.

    A null or empty text has no words, in either input. A long document gets its own shard. Rows are evaluated
    independently, even with null or duplicate ids. Benchmark items are deduplicated, and items with a null
    id are matched like any other.
    """
    flagged = _flag_contamination(docs, benchmark, window, min_hit_percent, block_bytes)
    return flagged.selectExpr("row_key.doc_id", "* EXCEPT (row_key)")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the documents that ``benchmark_overlap`` flags as contaminated."""
    flagged = _flag_contamination(
        docs, benchmark, window, min_hit_percent, BENCHMARK_BLOCK_BYTES
    )
    contaminated_keys = materialize(
        flagged.where("contaminated").select("row_key").distinct()
    )
    return join_findings(docs, contaminated_keys, "left_anti", rare=True)
