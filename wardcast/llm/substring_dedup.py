"""Exact substring deduplication across documents, using suffix sorting over a prefix-free parse.

Identical windows contain the same closing trigger, so suffixes can be sorted in independent shards:

1. Store the documents in compressed blocks and parse each block into phrases.
2. Count short hashes of the triggers. A phrase whose trigger occurs only once cannot be a duplicate.
3. Partition the remaining phrases by trigger, each as a *passage* that extends to the end of its last window.
4. Sort the suffixes of each shard's passages, which are highly repetitive. Adjacent suffixes reveal
   which windows also occur in an earlier document.
5. Join the results back to their blocks and remove the bytes covered by duplicate windows.

Hashes are used only for partitioning; duplicates are confirmed by comparing bytes. To limit skew, a block sends
each distinct passage once, and the phrases of a hot trigger are split into windows that are partitioned by the
hash of the whole window. Intermediate relays deduplicate passages, keeping the smallest document id. As a result,
no group receives much more than ``DedupSizes.fan_in`` copies of a text, regardless of how often it repeats or
how many blocks there are.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wardcast.functions.sql import summarize
from wardcast.llm.arrays import (
    to_bytes_list,
    flatten,
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    find_runs,
    to_struct_list_array,
    rebatch_by_text_bytes,
    unpack_binary,
)
from wardcast.llm.corpus import ID_AND_BYTES_EXPRS, WORK_BATCH_BYTES
from wardcast.llm.prefix_free import (
    MIN_WINDOW_BYTES,
    parse_phrases,
    sort_windows,
    substring_hashes,
    trigger_length,
)
from wardcast.llm.relays import (
    REPLY,
    REQUEST,
    RelayTopology,
    exchange_requests,
    build_replies,
)
from wardcast.llm.suffix_arrays import find_first_occurrences, compute_substring_ranks
from wardcast.session import get_total_cores
from wardcast.sources.scratch import materialize

WINDOW_BYTES = 50

UNIQUE, REPEATED, CROWDED = range(3)
SORTED_ANSWERS_EXPR = "array_sort(collect_list(struct(section, range, answers)))"


class DedupSizes(NamedTuple):
    """Tuning parameters for partitioning the work. They do not affect the result."""

    block_bytes: int = WORK_BATCH_BYTES
    triggers_per_bucket: int = 1 << 20
    passages_per_shard: int = 1 << 17
    crowded_from: int = 1 << 13
    fan_in: int = 1 << 12


class DedupLayout(NamedTuple):
    """Window size and partitioning settings shared by all tasks."""

    window: int
    sizes: DedupSizes
    buckets: int
    shards: int = 0


class Passages(NamedTuple):
    """The passages a section sends, sorted by shard. ``twin`` maps each window to the copy sent in its place."""

    shard: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    twin: np.ndarray


class Section:
    """The windows that start within a bounded byte range of a block. Most blocks have a single section."""

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        layout: DedupLayout,
    ):
        self.data = data
        self.offsets = offsets
        self.doc_ids = doc_ids
        self.layout = layout
        phrases = parse_phrases(data, offsets, layout.window)
        trigger_bytes = trigger_length(layout.window)
        self.phrases = phrases.where(phrases.n_windows > 0)
        self.hashes = substring_hashes(
            data, self.phrases.ends - trigger_bytes, trigger_bytes
        )

    def trigger_keys(self) -> np.ndarray:
        """Return the key of each phrase's closing trigger: its bucket in the high bits, then 32 bits of its hash."""
        return (
            self.hashes >> 32
        ) % self.layout.buckets << 32 | self.hashes & 0xFFFFFFFF

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the document containing each position."""
        return self.doc_ids[self.offsets.searchsorted(positions, "right") - 1]

    def passages(self, frequencies: np.ndarray) -> Passages:
        """Return the distinct passages, given the frequency class of each sorted, distinct trigger key."""
        window = self.layout.window
        canonical = np.arange(len(self.data), dtype=np.int32)

        def deduplicate(starts: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
            first = find_first_occurrences(
                compute_substring_ranks(
                    self.data, starts, starts + n_windows + window - 1
                )
            )
            canonical[concat_ranges(starts, n_windows)] = concat_ranges(
                starts[first], n_windows
            )
            return first == np.arange(len(first))

        frequency = frequencies[np.unique(self.trigger_keys(), return_inverse=True)[1]]
        starts = self.phrases.starts
        n_windows = self.phrases.n_windows
        candidates = np.flatnonzero(frequency != UNIQUE)
        candidates = candidates[deduplicate(starts[candidates], n_windows[candidates])]
        regular = candidates[frequency[candidates] == REPEATED]
        hot = candidates[frequency[candidates] == CROWDED]
        hot_windows = concat_ranges(starts[hot], n_windows[hot])
        hot_windows = hot_windows[deduplicate(hot_windows, np.ones_like(hot_windows))]
        shard = (
            np.append(
                self.hashes[regular], substring_hashes(self.data, hot_windows, window)
            )
            >> 16
        ) % self.layout.shards
        columns = (
            shard,
            np.append(starts[regular], hot_windows),
            np.append(n_windows[regular], np.ones_like(hot_windows)),
        )
        order = np.argsort(shard, kind="stable")
        return Passages(*(column[order] for column in columns), canonical[canonical])

    def repeated_windows(
        self, frequencies: np.ndarray, duplicate_flags: np.ndarray
    ) -> np.ndarray:
        """Return the starts of windows that occur in an earlier document, given a flag for each window sent."""
        sent = self.passages(frequencies)
        is_duplicate = np.zeros(len(self.data), dtype=bool)
        is_duplicate[concat_ranges(sent.starts, sent.n_windows)] = duplicate_flags
        unsent = np.flatnonzero(sent.twin != np.arange(len(self.data), dtype=np.int32))
        is_duplicate[unsent] = is_duplicate[sent.twin[unsent]] | (
            self.owners(sent.twin[unsent]) < self.owners(unsent)
        )
        return np.flatnonzero(is_duplicate)


class Block:
    """A stored row of documents sorted by id, with any lookup results joined to it."""

    def __init__(self, row: pa.StructScalar, layout: DedupLayout):
        self.row = row
        self.layout = layout
        self.number = row["block"].as_py()
        self.doc_ids = row["doc_ids"].values
        self.data = np.frombuffer(
            zstandard.decompress(row["texts"].as_buffer()), np.uint8
        )
        self.offsets = lengths_to_offsets(row["lengths"].values.to_numpy())

    def sections(self) -> Iterator[tuple[int, Section]]:
        """Yield each section with its start offset. Documents with a null id sort last and are excluded."""
        doc_ids = self.doc_ids.drop_null().to_numpy()
        section_bytes = self.layout.sizes.block_bytes
        offsets = self.offsets[: len(doc_ids) + 1]
        for start in range(0, offsets[-1], section_bytes):
            end = min(start + section_bytes + self.layout.window - 1, offsets[-1])
            yield start, Section(
                self.data[start:end],
                offsets.clip(start, end) - start,
                doc_ids,
                self.layout,
            )

    def answers(self, column: str, section: int) -> np.ndarray:
        """Return one result byte for each item the section sent, in request order."""
        replies = self.row[column].values
        if replies is None:
            return np.empty(0, np.uint8)
        start, end = (
            replies.field("section").to_numpy().searchsorted([section, section + 1])
        )
        return unpack_binary(replies.field("answers")[start:end])[0]


def _blocks(batches: Iterator[pa.RecordBatch], layout: DedupLayout) -> Iterator[Block]:
    return (Block(row, layout) for batch in batches for row in batch.to_struct_array())


def _store_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, batch in enumerate(
        rebatch_by_text_bytes(batches, block_bytes),
        TaskContext.get().partitionId() << 32,
    ):
        batch, list_offsets = batch.sort_by("doc_id"), np.array([0, len(batch)])
        data, offsets = unpack_binary(batch["text"])
        yield pa.record_batch(
            {
                "block": [block_id],
                "n_bytes": [len(data)],
                "doc_ids": to_list_array(batch["doc_id"], list_offsets),
                "lengths": to_list_array(np.diff(offsets), list_offsets),
                "texts": [zstandard.compress(data)],
            }
        )


class TriggerCountLookup(NamedTuple):
    """Looks up the corpus-wide frequency class of each trigger key."""

    crowded_from: int

    request_schema = f"{REQUEST}, hashes array<int>, counts array<int>"
    reply_schema = f"{REPLY}, n_passages bigint"

    def send(
        self,
        layout: DedupLayout,
        topology: RelayTopology,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the trigger count requests for stored blocks."""
        for block in _blocks(batches, layout):
            for start, section in block.sections():
                yield self._requests(
                    *np.unique(section.trigger_keys(), return_counts=True),
                    block.number,
                    start,
                    topology,
                )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Classify each requested key by its total count. See ``RequestHandler``."""
        _, totals, inverse = self._summed(requests)
        frequencies = np.select(
            [totals == 1, totals < self.crowded_from], [UNIQUE, REPEATED], CROWDED
        )
        return self._replies(requests, frequencies[inverse])

    def merge(
        self, requests: pa.Table, sender: int, section: int, topology: RelayTopology
    ) -> pa.RecordBatch:
        """Sum the counts per key. See ``RequestHandler``.

        Counts saturate at the int32 maximum, which is classified as ``CROWDED`` anyway.
        """
        keys, totals, _ = self._summed(requests)
        return self._requests(
            keys, np.minimum(totals, np.iinfo(np.int32).max), sender, section, topology
        )

    def pass_back(self, requests: pa.Table, answers: np.ndarray) -> pa.Table:
        """Map the results for the merged keys back to the original requests. See ``RequestHandler``."""
        return self._replies(requests, answers[self._summed(requests)[2]])

    @staticmethod
    def _summed(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct keys, their total counts, and the index of each requested key among them."""
        buckets, hashes, counts = (
            flatten(requests[name])[0] for name in ("parts", "hashes", "counts")
        )
        keys, inverse = np.unique(
            buckets.astype(np.int64) << 32 | hashes.view(np.uint32), return_inverse=True
        )
        return keys, np.bincount(inverse, counts), inverse

    @staticmethod
    def _requests(
        keys: np.ndarray,
        counts: np.ndarray,
        sender: int,
        section: int,
        topology: RelayTopology,
    ) -> pa.RecordBatch:
        envelopes, offsets = topology.envelopes(sender, section, keys >> 32)
        hashes = to_list_array(keys.astype(np.int32), offsets)
        counts = to_list_array(counts.astype(np.int32), offsets)
        return pa.record_batch({**envelopes, "hashes": hashes, "counts": counts})

    @staticmethod
    def _replies(requests: pa.Table, frequencies: np.ndarray) -> pa.Table:
        counts, offsets = flatten(requests["counts"])
        n_passages = np.add.reduceat(
            counts * (frequencies != UNIQUE), offsets[:-1], dtype=np.int64
        )
        return build_replies(requests, frequencies, offsets).append_column(
            "n_passages", pa.array(n_passages)
        )


class PassageBatch(NamedTuple):
    """Passages stored as byte ranges of ``data``, each with its shard and source document id."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    shards: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def received(cls, requests: pa.Table) -> Self:
        """Deserialize all passages in the requests, preserving their order."""
        data = b"".join(
            map(zstandard.decompress, to_bytes_list(requests["texts"].combine_chunks()))
        )
        lengths, shards, doc_ids = (
            flatten(requests[name])[0] for name in ("lengths", "parts", "doc_ids")
        )
        return cls(
            np.frombuffer(data, np.uint8),
            lengths_to_offsets(lengths)[:-1],
            lengths,
            shards,
            doc_ids,
        )

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Deduplicate the passages, keeping the smallest document id for each.

        Returns the distinct passages sorted by shard and bytes, and the index of each input passage among them.
        """
        ranks = compute_substring_ranks(
            self.data, self.starts, self.starts + self.lengths
        )
        _, first_indices, inverse = np.unique(
            self.shards.astype(np.int64) << 32 | ranks,
            return_index=True,
            return_inverse=True,
        )
        deduped = PassageBatch(
            self.data, *(column[first_indices] for column in self[1:])
        )
        np.minimum.at(deduped.doc_ids, inverse, self.doc_ids)
        return deduped, inverse

    def requests(
        self, sender: int, section: int, topology: RelayTopology
    ) -> pa.RecordBatch:
        """Serialize the passages, which must be sorted by shard, as compressed requests."""
        (envelopes, offsets), compressor = (
            topology.envelopes(sender, section, self.shards),
            zstandard.ZstdCompressor(),
        )
        texts = (
            self.data[concat_ranges(self.starts[lo:hi], self.lengths[lo:hi])]
            for lo, hi in pairwise(offsets)
        )
        payload = {
            "doc_ids": to_list_array(self.doc_ids, offsets),
            "lengths": to_list_array(self.lengths.astype(np.int16), offsets),
            "texts": pa.array(map(compressor.compress, texts), pa.binary()),
        }
        return pa.record_batch(envelopes | payload)


class DuplicateWindowLookup(NamedTuple):
    """Looks up whether each window of each passage also occurs in a document with a smaller id."""

    window: int

    request_schema = (
        f"{REQUEST}, doc_ids array<bigint>, lengths array<smallint>, texts binary"
    )
    reply_schema = REPLY

    def send(
        self,
        layout: DedupLayout,
        topology: RelayTopology,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the passage requests for stored blocks that have been joined with their trigger frequencies."""
        for block in _blocks(batches, layout):
            for start, section in block.sections():
                passages = section.passages(block.answers("frequencies", start))
                lengths = passages.n_windows + self.window - 1
                doc_ids = section.owners(passages.starts)
                passage_batch = PassageBatch(
                    section.data, passages.starts, lengths, passages.shard, doc_ids
                )
                yield passage_batch.requests(block.number, start, topology)

    def answer(self, requests: pa.Table) -> pa.Table:
        """Flag the windows that occur in an earlier document. See ``RequestHandler``.

        Identical windows are adjacent in the suffix order of a shard's distinct passages.
        """
        deduped, inverse = (requested := PassageBatch.received(requests)).distinct()
        data = deduped.data[concat_ranges(deduped.starts, deduped.lengths)]
        offsets = lengths_to_offsets(deduped.lengths)
        starts, is_group_start = sort_windows(data, offsets, self.window)
        min_doc_ids = np.repeat(deduped.doc_ids, deduped.lengths)
        group_starts = np.flatnonzero(is_group_start)
        min_doc_ids[starts] = np.minimum.reduceat(min_doc_ids[starts], group_starts)[
            np.cumsum(is_group_start) - 1
        ]
        n_windows = self._n_windows(requested)
        duplicate_flags = min_doc_ids[
            concat_ranges(offsets[inverse], n_windows)
        ] < np.repeat(requested.doc_ids, n_windows)
        return self._replies(requests, duplicate_flags, n_windows)

    def merge(
        self, requests: pa.Table, sender: int, section: int, topology: RelayTopology
    ) -> pa.RecordBatch:
        """Deduplicate the requested passages before forwarding them. See ``RequestHandler``."""
        return (
            PassageBatch.received(requests)
            .distinct()[0]
            .requests(sender, section, topology)
        )

    def pass_back(self, requests: pa.Table, answers: np.ndarray) -> pa.Table:
        """Map the results for the forwarded passages back to the original requests. See ``RequestHandler``.

        Each copy inherits the flags of the forwarded passage, unless that passage has a smaller document id,
        in which case all of the copy's windows are duplicates.
        """
        deduped, inverse = (requested := PassageBatch.received(requests)).distinct()
        n_windows = self._n_windows(requested)
        answer_offsets = lengths_to_offsets(self._n_windows(deduped))
        is_later = np.repeat(deduped.doc_ids[inverse] < requested.doc_ids, n_windows)
        return self._replies(
            requests,
            answers[concat_ranges(answer_offsets[inverse], n_windows)] | is_later,
            n_windows,
        )

    def _n_windows(self, passages: PassageBatch) -> np.ndarray:
        return passages.lengths - self.window + 1

    @staticmethod
    def _replies(
        requests: pa.Table, duplicate_flags: np.ndarray, n_windows: np.ndarray
    ) -> pa.Table:
        return build_replies(
            requests,
            duplicate_flags,
            lengths_to_offsets(n_windows)[flatten(requests["lengths"])[1]],
        )


def _remove_duplicate_spans(
    layout: DedupLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches, layout):
        is_removed = np.zeros(len(block.data), dtype=bool)
        for start, section in block.sections():
            duplicate_starts = section.repeated_windows(
                block.answers("frequencies", start), block.answers("verdicts", start)
            )
            disjoint_lengths = np.minimum(
                np.diff(duplicate_starts, append=len(section.data)), layout.window
            )
            is_removed[start + concat_ranges(duplicate_starts, disjoint_lengths)] = True
        # Insert a separator after each document so that runs cannot cross document boundaries.
        starts, ends = find_runs(np.insert(is_removed, block.offsets[1:], False))
        doc_starts = block.offsets + np.arange(len(block.offsets))
        span_offsets = starts.searchsorted(doc_starts)
        span_doc_starts = np.repeat(doc_starts[:-1], np.diff(span_offsets))
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.offsets),
                "spans": to_struct_list_array(
                    span_offsets,
                    start=starts - span_doc_starts,
                    end=ends - span_doc_starts,
                ),
                "kept": pack_binary(
                    block.data[~is_removed],
                    block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def dedup_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, sizes: DedupSizes = DedupSizes()
) -> DataFrame:
    """Remove substrings that also occur in an earlier document.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes for every row.

    A byte is removed if it is part of a ``window``-byte UTF-8 substring that also occurs in a document with a
    smaller id. All windows are compared against the original input. Spans are zero-based, end-exclusive byte
    ranges. A span boundary may split a character, so ``kept`` is binary.

    Null text is treated as empty, and long texts are processed in sections. Repeats within a text or between rows
    with the same id do not count as duplicates. Rows with a null id are returned intact and do not affect others.
    """
    if not MIN_WINDOW_BYTES <= window <= np.iinfo(np.int16).max // 2:
        raise ValueError(
            f"the window must have from {MIN_WINDOW_BYTES} to 16,383 bytes"
        )

    def get_partition_count(n_items: float | None, items_per_partition: int) -> int:
        return max(
            math.ceil((n_items or 0) / items_per_partition),
            get_total_cores(docs.sparkSession),
        )

    block_schema = "block bigint, n_bytes bigint, doc_ids array<bigint>, lengths array<bigint>, texts binary"
    blocks = materialize(
        docs.selectExpr(*ID_AND_BYTES_EXPRS).mapInArrow(
            partial(_store_blocks, sizes.block_bytes), block_schema
        )
    )
    n_bytes, n_sections = blocks.selectExpr(
        "sum(n_bytes)", f"sum(ceil(n_bytes / {sizes.block_bytes}))"
    ).first()
    n_triggers = (n_bytes or 0) * 2 / (window - trigger_length(window))
    layout = DedupLayout(
        window, sizes, get_partition_count(n_triggers, sizes.triggers_per_bucket)
    )

    def run_lookup(
        senders: DataFrame,
        handler: TriggerCountLookup | DuplicateWindowLookup,
        n_partitions: int,
    ) -> DataFrame:
        topology = RelayTopology.between(n_sections or 0, n_partitions, sizes.fan_in)
        requests = senders.mapInArrow(
            partial(handler.send, layout, topology), handler.request_schema
        )
        return exchange_requests(requests, topology, handler).withColumnRenamed(
            "sender", "block"
        )

    count_replies = run_lookup(
        blocks, TriggerCountLookup(sizes.crowded_from), layout.buckets
    )
    frequencies = materialize(
        summarize(
            count_replies,
            ["block"],
            f"{SORTED_ANSWERS_EXPR} AS frequencies",
            "sum(n_passages) AS sent",
        )
    )
    n_passages = frequencies.selectExpr("sum(sent)").first()[0]
    layout = layout._replace(
        shards=get_partition_count(n_passages, sizes.passages_per_shard)
    )

    enriched_blocks = blocks.join(frequencies.drop("sent"), "block", "left")
    duplicate_flags = summarize(
        run_lookup(enriched_blocks, DuplicateWindowLookup(window), layout.shards),
        ["block"],
        f"{SORTED_ANSWERS_EXPR} AS verdicts",
    )
    output_schema = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
    return enriched_blocks.join(duplicate_flags, "block", "left").mapInArrow(
        partial(_remove_duplicate_spans, layout), output_schema
    )
