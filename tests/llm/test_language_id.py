"""Test cross-parsing against brute-force substring search, and predictions against held-out labels."""

import math
import random
import re

import numpy as np
import pytest

from tests.llm.texts import make_documents, edge_case_rows
from tests.support import get_data_folder, collect_sorted
from wardcast.llm.arrays import lengths_to_offsets
from wardcast.llm.corpus import read_table
from wardcast.llm.language_id import (
    count_phrases,
    fit_language_model,
    identify_languages,
    build_transition_table,
    build_suffix_automaton,
)
from wardcast.llm.queries import predicted_languages

LABELLED_SCHEMA = "text string, lang string"
ENGLISH = "the quick brown fox jumps over the lazy dog"
RUSSIAN = "съешь же ещё этих мягких французских булок"


def brute_force_phrase_count(text: bytes, reference: bytes) -> int:
    n_phrases, phrase = 0, b""
    for i in range(len(text)):
        phrase = phrase + text[i : i + 1]
        if phrase not in reference:
            n_phrases, phrase = n_phrases + 1, b""
    return n_phrases


def test_suffix_automaton_phrase_counts_match_brute_force():
    rng = random.Random(11)
    references = [bytes(rng.choices(b"ab \xff", k=size)) for size in (0, 1, 40, 3000)]
    texts = [
        bytes(rng.choices(b"aab \xffz", k=size))
        for size in (0, 1, 511, 512, 0, 513, 50_000)
    ] + references
    texts += [b"a" * 9_000, b"ab" * 4_000, references[-1] * 3]
    tables = [
        build_transition_table(build_suffix_automaton(reference))
        for reference in references
    ]
    phrase_counts = count_phrases(
        tables,
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(list(map(len, texts))),
    )
    assert phrase_counts.tolist() == [
        [brute_force_phrase_count(text, reference) for text in texts]
        for reference in references
    ]


def test_predictions_and_scores_match_brute_force(spark):
    def normalize(text):
        return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())

    rng = random.Random(12)
    train_texts = {
        "a": "".join(rng.choices("aabÉ ,", k=900)),
        "b": "".join(rng.choices("abbé .", k=400)),
    }
    model = fit_language_model(
        spark.createDataFrame(
            [(text, lang) for lang, text in train_texts.items()], LABELLED_SCHEMA
        )
    )
    texts = ["a" + "".join(rng.choices("abé 7", k=n)) for n in (0, 5, 50, 3_000)] + [
        train_texts["a"],
        train_texts["b"] * 4,
    ]
    references = [normalize(f"{text} ") for text in train_texts.values()]
    expected = []
    bits_per_phrase = np.array(
        [math.log2(len(reference)) + 8 for reference in references]
    )
    for doc_id, text in enumerate(texts):
        phrase_counts = [
            brute_force_phrase_count(normalize(text), reference)
            for reference in references
        ]
        a_bits, b_bits = phrase_counts * bits_per_phrase
        margin = (
            abs(a_bits - b_bits)
            / bits_per_phrase.mean()
            / math.sqrt(min(phrase_counts) + 1)
        )
        expected.append(
            (
                doc_id,
                "a" if a_bits <= b_bits else "b",
                pytest.approx(1 / (1 + math.exp(-2 * margin))),
            )
        )
    predictions_df = identify_languages(make_documents(spark, enumerate(texts)), model)
    assert collect_sorted(predictions_df, "doc_id", "lang_pred", "score") == expected


def test_byte_budget_is_split_across_languages_without_truncating_texts(spark):
    rows = [(letter * 9, lang) for letter in "abcdefgh" for lang in "xy"] + [
        ("z" * 99, "z")
    ]
    model = fit_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), max_total_bytes=3 * 30
    )
    assert 2 ** (model.phrase_bits - 8) == pytest.approx([30, 30, 100])


def test_accuracy_on_held_out_documents(spark):
    folder = get_data_folder("sf0.01")
    held_out_df = (
        predicted_languages(spark, folder)
        .join(read_table(spark, folder, "documents"), "doc_id")
        .where("held_out")
    )
    accuracy, min_score, max_score = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "min(score)", "max(score)"
    ).first()
    assert accuracy >= 0.97 and 0 <= min_score <= max_score <= 1


def test_handles_edge_case_rows_in_training_and_inference(spark):
    train_rows = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (RUSSIAN * 9, "ru"),
        (None, "xx"),
        ("", "yy"),
        ("zzz", None),
    ]
    model = fit_language_model(
        spark.createDataFrame(train_rows, LABELLED_SCHEMA), max_bytes=200
    )
    assert model.languages == ["en", "ru"]
    rows = [
        (1, "12 + 3"),
        (2, "ЭТИХ БУЛОК"),
        (3, f"{RUSSIAN} " * 2000 + f"{ENGLISH} " * 70_000),
    ] + edge_case_rows("Lazy fox")
    predictions_df = identify_languages(make_documents(spark, rows), model).where(
        "NOT doc_id <=> -5"
    )
    assert predictions_df.where("(lang_pred = 'und') != (score = 0)").isEmpty()
    assert collect_sorted(predictions_df, "doc_id", "lang_pred") == [
        *[(None, "en"), (None, "en"), (None, "und"), (1, "und"), (2, "ru"), (3, "en")],
        *[
            (900, "und"),
            (901, "und"),
            (902, "und"),
            (903, "en"),
            (903, "en"),
            (903, "en"),
        ],
    ]


def test_handles_ties_and_empty_inputs(spark):
    tied_model = fit_language_model(
        spark.createDataFrame([(ENGLISH, "b"), (ENGLISH, "a")], LABELLED_SCHEMA)
    )
    empty_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    docs = make_documents(spark, [(1, ENGLISH)])
    assert collect_sorted(
        identify_languages(docs, tied_model), "lang_pred", "score"
    ) == [("a", 0.5)]
    assert collect_sorted(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == [("und", 0)]
    assert identify_languages(make_documents(spark, []), tied_model).count() == 0
