"""Test benchmark overlap against a brute-force comparison of all position pairs."""

import random
import re

import pytest

from tests.llm.texts import (
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from wardcast.llm.decontamination import benchmark_overlap, drop_contaminated


def items(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(doc_id, text, benchmark, window):
    words = split_words(text)
    matched_positions = set()
    matches = []
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in set(benchmark)
    ):
        candidates = []
        for doc_start in range(len(words)):
            for item_start in (
                i for i, word in enumerate(item_words) if word == words[doc_start]
            ):
                is_equal = [
                    a == b
                    for a, b in zip(
                        words[doc_start : doc_start + len(item_words)],
                        item_words[item_start:],
                    )
                ]
                if (length := [*is_equal, False].index(False)) >= min(
                    window, len(item_words)
                ):
                    matched_positions.update(range(doc_start, doc_start + length))
                    candidates.append((-length, doc_start, item_start))
        matches += [
            (item_id, -neg_length, doc_start, item_start)
            for neg_length, doc_start, item_start in sorted(candidates)[:1]
        ]
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(matches, key=repr),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 250])
def test_hit_counts_and_longest_matches_equal_brute_force(spark, block_bytes):
    rng = random.Random(9)

    def make_text(n_words):
        return "".join(
            rng.choice("aAbéb") + rng.choice([" ", "_", ", "]) for _ in range(n_words)
        )

    benchmark = [(n, make_text(rng.randint(4, 25))) for n in range(10)] + [
        (20, None),
        (21, "?!"),
        (None, "x9 É"),
    ]
    benchmark += [benchmark[0], (22, "a " * 9)]
    rows = [
        (n, make_text(rng.randrange(80)) + "other " + make_text(9)) for n in range(60)
    ] + edge_case_rows(benchmark[1][1])
    rows += [(70, "a " * 300), (71, "X9-É"), (72, "x9 é"), (73, make_text(3000))]
    result_df = benchmark_overlap(
        make_documents(spark, rows), items(spark, benchmark), 6, block_bytes=block_bytes
    )
    actual = [
        (*row[:3], sorted(map(tuple, row.matches), key=repr), row.contaminated)
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        (brute_force_overlap(*row, benchmark, 6) for row in rows), key=repr
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = " ".join(f"w{n}" for n in range(13))
    rows = [
        (n, f"{random_text(random.Random(n), n - 13)} {passage}") for n in (260, 261)
    ]
    docs = make_documents(spark, rows + [(1, passage[3:]), (None, passage), (2, None)])
    clean_df = drop_contaminated(docs, items(spark, [(1, passage + " more")]))
    assert clean_df.columns == docs.columns and collect_sorted(clean_df, "doc_id") == [
        (1,),
        (2,),
        (261,),
    ]


def test_finds_passage_at_end_of_text_exceeding_shard_size(spark):
    passage = " ".join(f"w{n}" for n in range(20))
    docs = make_documents(
        spark, [(1, f"{random_text(random.Random(3), 900_000)} {passage}")]
    )
    result_df = benchmark_overlap(docs, items(spark, [(7, passage)]))
    assert collect_sorted(result_df) == [(1, 900_020, 20, [(7, 20, 900_000, 0)], False)]


def test_handles_empty_inputs(spark):
    assert collect_sorted(
        benchmark_overlap(make_documents(spark, [(1, "a b")]), items(spark, []))
    ) == [(1, 2, 0, [], False)]
    assert (
        benchmark_overlap(make_documents(spark, []), items(spark, [(1, "a")])).count()
        == 0
    )
