"""Test token alignments and link counts against a token-by-token reference implementation. All texts are synthetic."""

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tiktoken.load import load_tiktoken_bpe

from tests.llm.texts import make_documents, sort_rows, edge_case_rows, random_text
from tests.support import get_data_folder, collect_sorted
from wardcast.llm import token_links
from wardcast.llm.alignment import align_tokens
from wardcast.llm.packed_memo import PackedCache
from wardcast.llm.queries import aligned_tokenizations, load_production_vocabularies
from wardcast.llm.token_links import link_statistics, count_token_pairs
from wardcast.llm.token_overlaps import project_token_values, token_overlaps
from wardcast.sources.scratch import materialize

VOCABULARIES = load_production_vocabularies()
TOKEN_BYTES = [vocabulary.token_bytes.to_pylist() for vocabulary in VOCABULARIES]
STATS_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\0",
    " ",
    "　",
    "'s",
    "a",
    "word",
    "7",
    "...",
    "é",
    "漢",
    "😀",
]
WORD_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"the same"]), max_size=4
).map(b"".join)
RNG = random.Random(41)
ROWS = [
    *enumerate("".join(RNG.choices(TEXT_FRAGMENTS, k=60)) for _ in range(60)),
    *enumerate(
        [
            "<|endoftext|> <s></s> <unk> <0x41>",
            " ",
            "tail ",
            "=" * 700,
            random_text(RNG, 3_000),
        ],
        100,
    ),
    (200, f"{random_text(RNG, 50)} \N{LOWER ONE EIGHTH BLOCK} reads back as a space"),
    *edge_case_rows("unbelievably tokenized"),
]


def reference_alignment(text):
    """Return one mapping per tokenizer from each token's end byte offset to its ID."""
    token_ids = [vocabulary.encode([text or ""])[0] for vocabulary in VOCABULARIES]
    tokens = [
        [id_to_bytes[token_id] for token_id in ids]
        for ids, id_to_bytes in zip(token_ids, TOKEN_BYTES)
    ]
    if not text or any(
        b"".join(side_tokens) != f" {text}".encode() for side_tokens in tokens
    ):
        return [{}, {}]
    return [
        dict(zip(accumulate(map(len, side_tokens)), ids))
        for side_tokens, ids in zip(tokens, token_ids)
    ]


def reference_groups(text):
    (a, b), groups = reference_alignment(text), [([], [])]
    for end in sorted(a | b):
        for side, members in zip((a, b), groups[-1]):
            members += [side[end]] if end in side else []
        groups += [([], [])] * (end in a and end in b)
    return groups[:-1]


def reference_overlaps(doc_id, text):
    sides = reference_alignment(text)
    group_ends = sorted(sides[0].keys() & sides[1].keys())
    token_ends = [list(side) for side in sides]
    for start, end in pairwise([0, *sorted(sides[0] | sides[1])]):
        a_position, b_position = (bisect_left(ends, end) for ends in token_ends)
        a_id = sides[0][token_ends[0][a_position]]
        b_id = sides[1][token_ends[1][b_position]]
        yield doc_id, bisect_left(
            group_ends, end
        ), a_position, a_id, b_position, b_id, start, end


def reference_statistics(rows):
    groups = [reference_groups(text) for _, text in rows]
    links = [
        [pair for group in doc_groups for pair in product(*group)]
        for doc_groups in groups
    ]
    pair_counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = Counter()
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return sort_rows(
        (
            doc_id,
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            len(doc_links),
            sum(pair_counts[pair] == max_counts[pair[0]] for pair in doc_links),
            sum(pair_counts[pair] for pair in doc_links),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group)
                for group in doc_groups
            ),
        )
        for (doc_id, _), doc_groups, doc_links in zip(rows, groups, links)
    )


def compute_link_statistics(alignments, **options):
    materialized_df = materialize(alignments)
    return link_statistics(
        materialized_df, materialize(count_token_pairs(materialized_df)), **options
    )


def test_token_bytes_match_rank_file_and_special_tokens_encode_as_plain_text(
    monkeypatch,
):
    monkeypatch.setenv("TIKTOKEN_CACHE_DIR", "")
    ranks = load_tiktoken_bpe(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    assert TOKEN_BYTES[0][:-1] == sorted(ranks, key=ranks.get)
    assert TOKEN_BYTES[1][3:259] == [bytes([byte]) for byte in range(256)]
    a, b = reference_alignment("<|endoftext|><s>")
    assert a and max(a.values()) < 50_256 and min(b.values()) > 2


@given(
    st.lists(st.lists(WORD_STRATEGY, max_size=12), max_size=8),
    st.sampled_from([1, 3, 12]),
)
@settings(deadline=None, database=None, max_examples=300)
def test_cache_is_correct_on_slot_collisions_and_at_capacity(batches, slot_bits):
    cache = PackedCache(lambda words: [word[::-1] * 3 for word in words], slot_bits)
    for words in batches:
        assert cache(pa.array(words, pa.binary())).to_pylist() == [
            word[::-1] * 3 for word in words
        ]


def test_cached_words_are_not_recomputed_regardless_of_batch_order():
    computed_words = []
    words = [b"", b"a", b"word", b"a rather long word"]
    cache = PackedCache(lambda misses: computed_words.extend(misses) or misses)
    for batch in (words, words[::-1], words * 2):
        cache(pa.array(batch))
    assert computed_words == words


@pytest.mark.parametrize("batch_bytes", [40, 1 << 18])
def test_overlaps_and_ids_are_independent_of_text_splitting(spark, batch_bytes):
    expected = []
    for doc_id, text in ROWS:
        a, b = reference_alignment(text)
        overlaps = bytes((end in a) + 2 * (end in b) for end in sorted(a | b))
        expected.append(
            (
                doc_id,
                *(np.array(list(side.values()), "<u2").tobytes() for side in (a, b)),
                overlaps,
            )
        )
    result_df = align_tokens(make_documents(spark, ROWS), *VOCABULARIES, batch_bytes)
    assert collect_sorted(
        result_df, "doc_id", "a_ids", "b_ids", "overlaps"
    ) == sort_rows(expected)


@pytest.mark.parametrize("rows_at_once", [7, 1 << 16])
def test_overlap_rows_are_independent_of_batch_size(spark, monkeypatch, rows_at_once):
    monkeypatch.setattr("wardcast.llm.token_overlaps.ROWS_AT_ONCE", rows_at_once)
    for rows in (ROWS, []):
        result_df = token_overlaps(
            align_tokens(make_documents(spark, rows), *VOCABULARIES), *VOCABULARIES
        )
        assert collect_sorted(result_df) == sort_rows(
            overlap for row in rows for overlap in reference_overlaps(*row)
        )


def test_projected_values_match_per_byte_reference(spark):
    rows = ROWS[:20]
    values = [(None, 0, 1.0)]
    byte_values = defaultdict(list)
    for doc_id, text in rows:
        a_ends, b_ends = map(list, reference_alignment(text))
        for position, (start, end) in enumerate(pairwise([0, *a_ends])):
            values.append(
                (doc_id, position, value := position / 4 if position % 5 else None)
            )
            for byte in range(start, end) if value else ():
                byte_values[doc_id, bisect_left(b_ends, byte + 1)].append(
                    (value / (end - start), value)
                )
    overlaps_df = token_overlaps(
        align_tokens(make_documents(spark, [*rows, (None, "no id")]), *VOCABULARIES),
        *VOCABULARIES,
    )
    projected_df = project_token_values(
        overlaps_df,
        spark.createDataFrame(values, "doc_id long, a_position long, value double"),
    )
    expected = [
        (*token_key, np.sum(pairs, axis=0)[0], np.mean(pairs, axis=0)[1])
        for token_key, pairs in byte_values.items()
    ]
    assert np.allclose(
        sorted(collect_sorted(projected_df.drop("b_id"))), sorted(expected)
    )


@pytest.mark.parametrize("broadcast_pairs", [0, 30, 10**6])
def test_link_statistics_are_independent_of_broadcast_limit(
    spark, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(token_links, "OVERLAPS_AT_ONCE", 500)
    monkeypatch.setattr(token_links, "PAIRS_PER_FLUSH", 300)
    result_df = compute_link_statistics(
        align_tokens(make_documents(spark, ROWS), *VOCABULARIES),
        broadcast_pairs=broadcast_pairs,
    )
    assert collect_sorted(result_df, *STATS_COLUMNS) == reference_statistics(ROWS)


def test_large_group_of_identical_tokens_is_counted_without_cross_product(spark):
    n = 200_000
    row = (
        np.full(n, 5, "<u4").tobytes(),
        np.full(n, 6, "<u4").tobytes(),
        bytes([1, 2] * (n - 1) + [3]),
    )
    result_df = compute_link_statistics(
        spark.createDataFrame([row] * 2, "a_ids binary, b_ids binary, overlaps binary")
    )
    assert collect_sorted(result_df) == [(n**2, n**2, 2 * n**2)] * 2


def test_handles_long_text_invalid_utf8_and_empty_input(spark):
    long_rows = [(1, random_text(random.Random(42), 150_000))]
    malformed_df = spark.sql("SELECT 2L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    result_df = compute_link_statistics(
        align_tokens(
            make_documents(spark, long_rows).unionByName(malformed_df, True),
            *VOCABULARIES,
        )
    )
    assert collect_sorted(result_df, *STATS_COLUMNS) == reference_statistics(
        [*long_rows, (2, None)]
    )
    assert (
        compute_link_statistics(
            align_tokens(make_documents(spark, []), *VOCABULARIES)
        ).count()
        == 0
    )


def test_report_contains_sha256_of_groups(spark):
    folder = get_data_folder("sf0.001")
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    ]
    expected = [
        (*stats, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *stats, groups in reference_statistics(rows)
    ]
    assert collect_sorted(aligned_tokenizations(spark, folder)) == expected
