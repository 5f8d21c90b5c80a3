"""Test the string kernel against its definition and the classifier on held-out texts. All texts are synthetic."""

import math
import random
import re
from collections import Counter
from functools import cache
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import make_documents, edge_case_rows, random_text
from tests.support import get_data_folder, pairwise_auc, collect_sorted
from wardcast.llm.corpus import read_table
from wardcast.llm.queries import TOXICITY_HOLDOUT_FILTER, fit_production_toxicity_model
from wardcast.llm.sampling import TEXT_KEY_EXPRS, sample_texts
from wardcast.llm.string_kernel import DECAY, DEGREE, SPELLING_DECAY, Landmarks
from wardcast.llm.toxicity import (
    SIGMOID_SLOPE,
    ToxicityModel,
    drop_toxic,
    fit_svm,
    fit_toxicity_model,
    score_toxicity,
)

INSULTS = ["nincompoop", "dunderhead", "lümmel"]
LABEL_SCHEMA = "doc_id bigint, toxic int"

OBFUSCATIONS = {
    "spaces between all letters": " ".join,
    "dots between all letters": ".".join,
    "an inserted letter": lambda word: f"{word[:2]}x{word[2:]}",
    "two inserted letters": lambda word: f"{word[:1]}q{word[1:3]}7{word[3:]}",
    "a space in the middle": lambda word: f"{word[: len(word) // 2]} {word[len(word) // 2 :]}",
    "a letter four times": lambda word: word[:2] + 3 * word[2] + word[2:],
    "between commas": "was,{},today".format,
    "before a hyphen": "{}-looking".format,
}


def encode_utf16(words) -> list[bytes]:
    return [word.encode("utf-16-le") for word in words]


@cache
def subsequence_weights(word: str) -> Counter:
    weights, padded = Counter(), f" {word} "
    for indices in combinations(range(len(padded)), 3):
        weights["".join(padded[i] for i in indices)] += DECAY ** (
            indices[2] - indices[0] - 2
        )
    return weights


def reference_similarity(word: str, other: str) -> float:
    a = subsequence_weights(word)
    b = subsequence_weights(other)
    return (
        sum(a[key] * b[key] for key in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    ) ** DEGREE


def reference_spelling_weight(words: list[str], landmark: str) -> float:
    """Return the weight of the shortest prefix of ``words`` with the landmark as a subsequence anchored at both ends."""
    for n_words in range(1, len(words) + 1):
        if re.fullmatch(".*".join(landmark), "".join(words[:n_words])):
            merged_words = merge_spelled_out_words(words[:n_words])
            n_extra_letters = sum(
                len(list(groupby(word))) for word in merged_words
            ) - len(list(groupby(landmark)))
            return SPELLING_DECAY ** (n_extra_letters + 2 * (len(merged_words) - 1) - 2)
    return 0.0


def merge_spelled_out_words(words: list[str]) -> list[str]:
    runs = groupby(words, key=lambda word: len(word) == 1)
    return [
        word
        for is_spelled_out, run in runs
        for word in (["".join(run)] if is_spelled_out else run)
    ]


def reference_score(text: str, landmarks: list[str], model: ToxicityModel) -> float:
    """Score a text one sliding window at a time. Assumes no sentence begins or ends with a single-letter word."""
    sentences = [
        re.findall(r"[^\W_]+", part) for part in re.split(r"[.!?] |\n", text.lower())
    ]
    margins = []
    remaining_words = [word for sentence in sentences for word in sentence]
    for sentence in filter(None, sentences):
        tokens = []
        for word in merge_spelled_out_words(sentence):
            chunks = [
                [word[start : start + 24], 0.0]
                for start in range(0, max(len(word) - 12, 1), 12)
            ]
            offset = 0
            while offset < len(word):
                spelling_score = sum(
                    w * reference_spelling_weight(remaining_words, landmark)
                    for w, landmark in zip(model.spelling_weights, landmarks)
                )
                chunks[min(offset // 12, len(chunks) - 1)][1] += spelling_score
                offset += len(remaining_words.pop(0))
            tokens += chunks
        for start in range(max(len(tokens) - 15, 1)):
            words, spelling_score = zip(*tokens[start : start + 16])
            similarities = [
                [reference_similarity(word, landmark) for landmark in landmarks]
                for word in set(words)
            ]
            margins.append(sum(similarities @ model.coefficients) + sum(spelling_score))
    return 1 / (1 + math.exp(-SIGMOID_SLOPE * (max(margins, default=0) + model.bias)))


def test_kernel_sums_over_all_common_subsequences():
    words = [
        "banana",
        "bandana",
        "ananas",
        "a",
        "nab",
        "bänana",
        "b" + "x" * 21 + "an",
        "a" * 24,
    ]
    expected = [
        [reference_similarity(word, other) for other in words]
        for word in [*words, "zebra", "漢"]
    ]
    assert np.allclose(
        Landmarks(encode_utf16(words)).kernel(encode_utf16([*words, "zebra", "漢"])),
        expected,
        rtol=1e-5,
        atol=0,
    )


def test_scores_match_reference_implementation():
    rng = random.Random(11)
    landmarks = ["abc", "baab", "cé", "ccab", "bb"]
    model = ToxicityModel(
        Landmarks(encode_utf16(landmarks)),
        np.array([0.2, 0.1, 0.1, -0.2, -0.1]),
        np.full(3, 0.01),
        -0.3,
    )

    def random_sentence():
        lengths = [
            2,
            *rng.choices([1, 1, 2, 3, 3, 4, 6, 24, 25, 40], k=rng.choice([0, 3, 30])),
            3,
        ]
        return "".join(
            "".join(rng.choices("aAbbcÉ", k=n)) + rng.choice(" ,-😀_") for n in lengths
        )

    texts = [
        "?!",
        *(
            rng.choice([". ", "! ", "\n\n"]).join(
                random_sentence() for _ in range(n % 4)
            )
            for n in range(30)
        ),
    ]
    expected = [reference_score(text, landmarks, model) for text in texts]
    assert np.allclose(
        model.scores(pa.array(texts, pa.binary())), expected, rtol=0, atol=1e-6
    )


def test_nystroem_features_reconstruct_landmark_kernel():
    landmarks = Landmarks(encode_utf16(["banana", "bandana", "ananas", "banana"]))
    features = landmarks.kernel(landmarks.words) @ landmarks.whitening()
    assert np.allclose(
        features @ features.T, landmarks.kernel(landmarks.words), atol=1e-5
    )


def test_svm_gradient_is_zero_at_fitted_weights():
    rng = np.random.default_rng(12)
    features = rng.normal(size=(300, 5))
    labels = np.sign(features[:, 0] + rng.normal(size=300) - 0.5)
    weights, bias = fit_svm(features, labels, cost=1)
    dual_coefficients = (
        2 * labels * np.maximum(1 - labels * (features @ weights + bias), 0)
    )
    assert np.allclose(
        [*weights, bias],
        [*(dual_coefficients @ features), dual_coefficients.sum()],
        atol=1e-6,
    )


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(13)
    texts = (
        f"{random_text(rng, 9)}. {random_text(rng, 4)} {rng.choice(INSULTS) * (n % 3 == 0)}"
        for n in range(300)
    )
    return [(n, f"{text} {random_text(rng, 30)}") for n, text in enumerate(texts)]


def fit_model(spark, rows, partitions=3):
    labels = [(n, int(n % 3 == 0)) for n in range(300)] + [
        (0, 1),
        (None, 1),
        (900, 1),
        (901, 0),
        (903, None),
    ]
    return fit_toxicity_model(
        make_documents(spark, rows, partitions),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


@pytest.fixture(scope="module")
def model(spark, labelled):
    return fit_model(spark, labelled + edge_case_rows("bal"))


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    rng = random.Random(14)
    obfuscated_insults = [
        "DUNDERHEAD!",
        "LÜMMEL",
        "d.u.n.d.e.r.h.e.a.d",
        "n i n c o m p o o p",
    ]
    obfuscated_insults += [
        "dunderxhead",
        "nin\N{ZERO WIDTH SPACE}compoop",
        *(obfuscate("lümmel") for obfuscate in OBFUSCATIONS.values()),
    ]
    toxic = [
        f"{random_text(rng, 20)} {word} {random_text(rng, 20)}"
        for word in obfuscated_insults
    ]
    toxic += [f"{random_text(rng, 600_000)} nincompoop"]
    clean = [random_text(rng, 5_000), "x" * 300_000, "bal " * 500]
    scored_df = score_toxicity(make_documents(spark, enumerate(toxic + clean)), model)
    assert [
        predicted for _, predicted in collect_sorted(scored_df, "doc_id", "predicted")
    ] == [1] * len(toxic) + [0] * 3


def test_scores_edge_case_rows_and_keeps_non_toxic_rows(spark, model):
    docs = make_documents(spark, edge_case_rows("you dunderhead"))
    assert score_toxicity(docs, model).where("score BETWEEN 0 AND 1").count() == 10
    non_toxic_df = drop_toxic(docs, model)
    assert collect_sorted(non_toxic_df, "doc_id", "score") == [
        (doc_id, "extra") for doc_id in (None, -5, 900, 901, 902)
    ]
    assert score_toxicity(make_documents(spark, []), model).count() == 0


def test_model_is_invariant_to_unlabelled_rows_duplicates_and_partitioning(
    spark, labelled, model
):
    refitted_model = fit_model(
        spark,
        labelled[::-1] + labelled[:50] + [(5_000, "dunderhead " * 9)],
        partitions=1,
    )
    assert np.array_equal(refitted_model.coefficients, model.coefficients)


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(0, 1), (3, 1)]])
def test_scores_are_one_half_when_a_class_is_missing(spark, labelled, labels):
    docs = make_documents(spark, labelled[:5] + [(9, None)])
    untrained_model = fit_toxicity_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert (
        collect_sorted(score_toxicity(docs, untrained_model), "score", "predicted")
        == [(0.5, 0)] * 6
    )


def test_sample_respects_row_and_byte_limits(spark):
    docs = make_documents(
        spark, [(n, f"{n:04d}" * (1 + 9 * (n % 2))) for n in range(400)]
    )
    sample = sample_texts(
        docs,
        docs.selectExpr("doc_id % 2 AS label", *TEXT_KEY_EXPRS),
        max_rows=20,
        max_bytes=400,
    )
    assert collect_sorted(sample.rows.groupBy("label").count()) == [
        (0, 20),
        (1, 10),
    ] and sample.population == {0: 200, 1: 200}


def test_production_model_is_accurate_on_holdout_and_robust_to_obfuscation(spark):
    folder = get_data_folder("sf0.1")
    docs = read_table(spark, folder, "documents")
    model = fit_production_toxicity_model(docs, folder)
    holdout_df = docs.where(TOXICITY_HOLDOUT_FILTER).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    scores, labels = map(
        np.array,
        zip(*collect_sorted(score_toxicity(holdout_df, model), "score", "toxic")),
    )
    assert pairwise_auc(scores, labels) > 0.95
    assert (
        np.mean(scores[labels == 1] >= 0.7) > 0.85
        and np.mean(scores[labels == 0] >= 0.7) < 0.02
    )

    insults = [
        word.decode("utf-16-le")
        for word in model.landmarks.words[: len(model.spelling_weights)]
    ]
    assert len(insults) >= 20
    for name, obfuscate in OBFUSCATIONS.items():
        texts = pa.array(
            [f"The report was {obfuscate(word)} and that is all." for word in insults],
            pa.binary(),
        )
        assert np.mean(model.scores(texts) >= 0.7) >= 0.9, name
