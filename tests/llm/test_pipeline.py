"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.texts import make_documents, random_text
from wardcast.llm.queries import load_production_encoder

FOOTER = "Subscribe to the newsletter for more of these made-up stories"


def run_pipeline(spark, folder, rows, labels, benchmark_items):
    tables = {
        "documents": make_documents(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return corpus_pipeline.run(spark, str(folder))


@pytest.fixture
def same_columns_throughout(monkeypatch):
    def with_schema_check(stage):
        def wrapper(spark, docs, folder):
            result_df = stage(spark, docs, folder)
            assert result_df.dtypes == docs.dtypes
            return result_df

        return wrapper

    *cleaning_stages, final_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            *((name, with_schema_check(stage)) for name, stage in cleaning_stages),
            final_stage,
        ],
    )


@pytest.mark.usefixtures("same_columns_throughout")
def test_each_stage_removes_only_its_injected_case(spark, tmp_path):
    rng = random.Random(15)
    clean_texts = {n: random_text(rng, 80) for n in range(60)} | {
        60: random_text(rng, 800_000)
    }
    toxic_texts = {
        100 + n: f"{random_text(rng, 40)} dunderhead {random_text(rng, 40)}"
        for n in range(30)
    }
    question = random_text(rng, 20)
    rows = [
        (n, f"{text}\n{FOOTER}" if n < 6 else text) for n, text in clean_texts.items()
    ] + list(toxic_texts.items())
    rows += [
        (200, clean_texts[7].replace(" ", "  ")),
        (8, clean_texts[8]),
        (None, clean_texts[9]),
    ]
    rows += [(300, f"{random_text(rng, 50)} {question}")]
    labels = [
        (n, int(n in toxic_texts)) for n in [*clean_texts, *toxic_texts] if n % 10
    ]
    pieces_df = run_pipeline(
        spark, tmp_path, rows + [(400, None), (401, "")], labels, [(1, question)]
    )

    token_ids_by_doc = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    encoder = load_production_encoder()
    expected_texts = clean_texts | {5: f"{clean_texts[5]}\n{FOOTER}", 400: ""}
    assert token_ids_by_doc == {
        n: encoder(pa.array([text.encode()]))[0].tolist()
        for n, text in expected_texts.items()
    }


def test_empty_inputs_return_no_pieces(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], [], []).count() == 0
