"""Test the built-in reports on full tables against reference SQL or brute-force implementations."""

import hashlib
import os
import zlib
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.test_secret_scan import reference_strong_spans
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_substring_dedup import brute_force_dedup
from tests.support import assert_same_rows, get_data_folder, collect_sorted, run_sql
from wardcast.llm import queries, queries_sql

REFERENCE_SQL = {
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
}


@pytest.fixture(scope="module")
def folder():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="module")
def rows(folder):
    return sorted(
        (row["doc_id"], row["text"]) for row in read_rows(folder, "documents")
    )


def sha256_hex(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def crc32_bucket(doc_id: int, num_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_buckets


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_rows(folder, **tables) -> str:
    for table_name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{table_name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_reports_match_reference_sql(spark, query):
    assert_same_rows(
        query(spark, get_data_folder("sf0.01")),
        run_sql(REFERENCE_SQL[query], get_data_folder("sf0.01")),
    )


def test_substring_report_matches_brute_force(spark, folder, rows):
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256_hex(deduped))
        for doc_id, size, spans, deduped in brute_force_dedup(rows)
    ]
    assert collect_sorted(queries.deduplicated_substrings(spark, folder)) == expected


def test_secret_report_matches_reference(spark, folder, rows):
    expected = []
    for doc_id, text in rows:
        spans = reference_strong_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256_hex(
                    ",".join(":".join(map(str, span)) for span in spans).encode()
                ),
            )
        )
    assert collect_sorted(queries.secret_spans(spark, folder).drop("spans")) == expected


def test_fingerprint_report_matches_reference(spark, folder, rows):
    expected = [
        (doc_id, f"{reference_fingerprint(text) % 2**64:016x}") for doc_id, text in rows
    ]
    assert (
        collect_sorted(queries.simhash_groups(spark, folder), "doc_id", "fingerprint")
        == expected
    )


def test_packing_report_covers_every_token_exactly_once(spark, folder, rows):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in (
        queries.packed_pieces(spark, folder).orderBy("sequence_id", "offset").collect()
    ):
        assert (piece.start, piece.offset) == (
            doc_lengths[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
            )
        )
        assert piece.doc_tokens == len(token_ids_by_doc[piece.doc_id])
        doc_lengths[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    *full_lengths, last_length = sequence_lengths.values()
    assert set(full_lengths) == {4096} and last_length <= 4096


def test_toxicity_report_is_accurate_without_label_leakage(spark, tmp_path):
    labels, docs = (
        read_rows(get_data_folder("sf0.01"), name) for name in ("labels", "documents")
    )
    held_out_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if crc32_bucket(row["doc_id"], 3) == 1
    }
    # Flip the held-out labels to check for leakage: no score should change.
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out_labels else row
        for row in labels
    ]
    report = queries.toxicity_scores(spark, get_data_folder("sf0.01")).toArrow()
    assert_same_rows(
        queries.toxicity_scores(
            spark, write_rows(tmp_path, documents=docs, labels=flipped_labels)
        ),
        report,
    )

    predictions = {row["doc_id"]: row for row in report.to_pylist()}
    assert len(report) == len(docs)
    assert all(
        row["held_out"] == (crc32_bucket(doc_id, 3) == 1)
        for doc_id, row in predictions.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in predictions.values()
    )
    assert (
        fmean(
            predictions[doc_id]["predicted"]
            for doc_id, toxic in held_out_labels.items()
            if toxic
        )
        > 0.7
    )
    assert (
        fmean(
            predictions[doc_id]["predicted"]
            for doc_id, toxic in held_out_labels.items()
            if not toxic
        )
        < 0.05
    )


def test_language_report_is_accurate_without_label_leakage(spark, tmp_path):
    docs = read_rows(get_data_folder("sf0.01"), "documents")
    held_out_labels = {
        row["doc_id"]: row["lang"]
        for row in docs
        if crc32_bucket(row["doc_id"], 5) == 0
    }
    # Label the held-out documents with a dummy language to check for leakage: the model must never learn it.
    masked_docs = [
        row | {"lang": "hidden"} if row["doc_id"] in held_out_labels else row
        for row in docs
    ]
    report = queries.predicted_languages(
        spark, write_rows(tmp_path, documents=masked_docs)
    ).collect()

    assert len(report) == len(docs)
    assert {row.doc_id for row in report if row.held_out} == set(held_out_labels)
    assert all(row.lang_pred != "hidden" and 0 <= row.score <= 1 for row in report)
    assert (
        fmean(
            row.lang_pred == held_out_labels[row.doc_id]
            for row in report
            if row.held_out
        )
        > 0.9
    )
