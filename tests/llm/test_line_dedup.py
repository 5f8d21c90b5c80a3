"""Test line deduplication against a brute-force implementation in pure Python."""

import random
import string
from collections import defaultdict

from tests.llm.texts import (
    make_documents,
    sort_rows,
    edge_case_rows,
    random_text,
    uses_python_worker,
)
from tests.support import collect_sorted
from wardcast.llm.line_dedup import dedup_lines, build_keep_bitmaps

FOOTER = "All rights reserved by the Owners of this Page"


def brute_force_dedup(rows):
    def normalize(line):
        return line.strip(string.whitespace).encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def assert_matches_brute_force(spark, rows):
    result_df = dedup_lines(make_documents(spark, rows))
    assert collect_sorted(
        result_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == sort_rows(brute_force_dedup(rows))
    return result_df


def test_line_length_and_document_frequency_thresholds(spark):
    rows = [
        (
            n,
            f"{'é' * 40}\n{'😀' * 39}\n\n \x0b{FOOTER.upper() if n % 2 else FOOTER}\r\n",
        )
        for n in range(5)
    ]
    rows += [(10 + n, f"{'x' * 40}\n{'x' * 40}") for n in range(4)] + [
        (13, "x" * 40),
        (20, "É" * 40),
    ]
    result_df = assert_matches_brute_force(
        spark, rows + edge_case_rows(f"{FOOTER}\n{FOOTER}")
    )
    assert collect_sorted(result_df.select("keep", "row_key").distinct()) == [
        ("extra", "extra")
    ]
    assert not uses_python_worker(result_df)


def test_handles_skewed_line_frequency_and_long_document(spark, no_broadcast):
    rng = random.Random(2)
    line_pool = [random_text(rng, 12) for _ in range(900)] + [FOOTER] * 450
    rows = [(n, "\n".join(rng.choices(line_pool, k=3))) for n in range(3000)]
    assert_matches_brute_force(
        spark,
        rows
        + [(77, "\n".join(rng.choices(line_pool, k=20_000)))]
        + edge_case_rows(FOOTER),
    )


def test_drops_many_lines_from_single_document(spark):
    long_doc_df = spark.sql(
        f"SELECT 0L AS doc_id, repeat('{FOOTER}\\nx\\n', 500000) AS text"
    )
    deduped_df = dedup_lines(
        make_documents(spark, [(n, FOOTER) for n in range(1, 5)])
        .select("doc_id", "text")
        .union(long_doc_df)
    )
    result_df = deduped_df.where("doc_id = 0").selectExpr(
        "n_dropped", "text = repeat('x\\n', 500000)"
    )
    assert collect_sorted(result_df) == [(500_000, True)]


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    rows = [(n, "\n" * 127 + FOOTER) for n in range(5)]
    bitmaps = build_keep_bitmaps(make_documents(spark, rows)).collect()
    assert sorted((row.row_key.doc_id, row.keep) for row in bitmaps) == [
        (n, {1: 2**63 - 1}) for n in range(4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [])
