"""Test suffix ordering against Python's sort and substring deduplication against a brute-force window index."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import make_documents, sort_rows, edge_case_rows, random_text
from wardcast.llm import relays
from wardcast.llm.arrays import lengths_to_offsets
from wardcast.llm.prefix_free import sort_windows
from wardcast.llm.substring_dedup import DedupSizes, dedup_substrings
from wardcast.llm.suffix_arrays import compute_suffix_ranks

FRAGMENT_STRATEGY = st.sampled_from(
    [b"\0", b"\xff", b"ab", b"a" * 17, b"the same old passage, again and again"]
)


@given(st.lists(st.integers(0, 3), max_size=80))
@settings(deadline=None, database=None)
def test_suffix_rank_equals_number_of_smaller_suffixes(symbols):
    symbols = [*symbols, 0]
    suffixes = [symbols[i : symbols.index(0, i)] for i in range(len(symbols))]
    assert compute_suffix_ranks(np.array(symbols)).tolist() == [
        sum(other < suffix for other in suffixes) for suffix in suffixes
    ]


@given(
    st.lists(st.lists(FRAGMENT_STRATEGY, max_size=12).map(b"".join), max_size=6),
    st.sampled_from([16, 17, 31, 50]),
)
@settings(deadline=None, database=None, max_examples=300)
def test_prefix_free_parsing_sorts_windows_in_suffix_order(texts, window):
    offsets = lengths_to_offsets([len(text) for text in texts])
    suffixes = {
        start + i: text[i:]
        for start, text in zip(offsets, texts)
        for i in range(len(text) - window + 1)
    }
    starts, is_new_window = sort_windows(
        np.frombuffer(b"".join(texts), np.uint8), offsets, window
    )
    ordered = [suffixes[start] for start in starts]
    assert sorted(starts) == sorted(suffixes) and ordered == sorted(ordered)
    assert is_new_window.tolist() == [
        current[:window] != previous[:window]
        for previous, current in zip([b"", *ordered], ordered)
    ]


def brute_force_dedup(rows, window=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for i in range(len(text) - window + 1):
            first_doc_ids.setdefault(text[i : i + window], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(0 if doc_id is None else len(text) - window + 1):
            if first_doc_ids[text[i : i + window]] < doc_id:
                removal_mask[i : i + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


@pytest.mark.parametrize(
    "sizes",
    [
        DedupSizes(),
        DedupSizes(3000, 500, 300, 6),
        DedupSizes(3000, 2000, 3000, 6, fan_in=7),
    ],
)
def test_removes_exactly_the_duplicated_bytes(spark, sizes, no_broadcast):
    rng = random.Random(10)
    source = random_text(rng, 600)

    def random_excerpt():
        start = rng.randrange(len(source))
        return rng.choice(
            [
                source[start : start + rng.randrange(30, 200)],
                random_text(rng, 4),
                source[:70],
            ]
        )

    texts = [
        "".join(random_excerpt() for _ in range(rng.randrange(6))) for _ in range(200)
    ] + [source] * 70
    texts += ["=" * n for n in (49, 50, 51, 4000)] + [
        "ab" * 90,
        "ba" * 25,
        "".join(random_excerpt() for _ in range(900)),
    ]
    rng.shuffle(texts)
    rows = (
        list(enumerate(texts)) + edge_case_rows(random_text(rng, 40)) + [(None, source)]
    )
    result = dedup_substrings(make_documents(spark, rows), sizes=sizes).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows))


def test_substring_shared_by_all_blocks_does_not_skew_groups(spark, monkeypatch):
    rng = random.Random(11)
    original_first_step = relays.first_step
    max_group_sizes = []
    footer = random_text(rng, 30)
    rows = [
        (doc_id, f"{random_text(rng, 12)} {footer}")
        for doc_id in rng.sample(range(400), 400)
    ]

    def spy_first_step(requests, route):
        groups = original_first_step(requests, route)
        max_group_sizes.append(groups.count().selectExpr("max(count)").first()[0])
        return groups

    monkeypatch.setattr(relays, "first_step", spy_first_step)
    max_text_bytes = max(len(text.encode()) for _, text in rows)
    result = dedup_substrings(
        make_documents(spark, rows),
        sizes=DedupSizes(max_text_bytes, crowded_from=100, fan_in=20),
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows))
    assert len(max_group_sizes) == 4 and max(max_group_sizes) <= 2 * 20


@pytest.mark.parametrize("n_senders", [0, 1, 4096, 4097, 50_000_000])
def test_messages_per_sender_are_bounded_at_any_scale(n_senders):
    topology = relays.RelayTopology.between(n_senders, max(n_senders, 1), 4096)
    envelopes, _ = topology.envelopes(
        0, 0, np.linspace(0, topology.n_parts - 1, 200_000).astype(np.int64)
    )
    assert (
        len(envelopes["range"]) <= topology.fan_in <= 4096
        and topology.span * topology.fan_in >= n_senders
    )


def test_handles_empty_input_and_null_text(spark):
    assert dedup_substrings(make_documents(spark, [])).count() == 0
    assert [
        tuple(row)
        for row in dedup_substrings(make_documents(spark, [(1, None)])).collect()
    ] == [(1, 0, [], b"")]
