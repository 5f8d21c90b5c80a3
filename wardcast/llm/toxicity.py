"""Toxicity scoring with a support vector machine and a subsequence string kernel.

The kernel between two sentences has two parts. The first sums the pairwise similarities of their distinct words,
approximated with Nystrom landmarks, and learns word families. The second compares their fuzzy spelling matches against
each high-confidence toxic landmark, and is robust to inserted letters, repeated letters, spaces and punctuation. A
margin is therefore a sum over words and spelling matches, and each word is compared with the landmarks only once. A
document's score is the maximum over its sentences, and a long sentence's score is the maximum over its sliding windows.

Sentence labels are derived from document labels: every sentence of a clean document is clean, and the highest-scoring
sentence of a toxic document is toxic (multiple-instance learning; Andrews, Tsochantaridis and Hofmann, 2002).
"""

import random
import string
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from wardcast.functions.sql import summarize
from wardcast.llm.arrays import (
    to_bytes_list,
    run_start_mask,
    lengths_to_parent_indices,
    release_freed_memory,
    slice_by_text_bytes,
)
from wardcast.llm.corpus import share
from wardcast.llm.sampling import TEXT_KEY_EXPRS, sample_texts
from wardcast.llm.sentences import WINDOW_WORDS, SentenceBatch, WordWindows
from wardcast.llm.string_kernel import Landmarks, find_landmark_spellings
from wardcast.llm.words import WordCache
from wardcast.settings import SEED

THRESHOLD = 0.7

# Per-class limits on the training sample.
MAX_TRAINING_DOCUMENTS = 2_000
MAX_TRAINING_BYTES = 6 << 20

TEXT_BATCH_BYTES = 1 << 19
WINDOW_BATCH_SIZE = 512

N_TOXIC_LANDMARKS = 192
N_CLEAN_LANDMARKS = 192
RELABEL_ROUNDS = 3
CLEAN_SENTENCES_PER_STEP = 2_000
SVM_COST = 2.0

# Number of obfuscated variants added to the training set for each high-confidence toxic word.
N_OBFUSCATIONS = 12

# Log-odds per unit of margin: a sentence on the toxic margin scores 0.98, and one on the clean margin 0.02.
SIGMOID_SLOPE = 4.0


def extract_windows(texts: pa.Array, target_words: Sequence[bytes]) -> WordWindows:
    """Extract word windows from binary texts in batches, along with their spelling matches for ``target_words``."""
    batches = (
        SentenceBatch.of(texts[chunk])
        for chunk in [*slice_by_text_bytes(texts, TEXT_BATCH_BYTES)] or [slice(0)]
    )
    first, *rest = (
        WordWindows.of(sentences, find_landmark_spellings(sentences, target_words))
        for sentences in batches
    )
    return WordWindows.joined([first, *rest]) if rest else first


class ToxicityModel:
    """A fitted SVM. A window's margin is the sum of ``bias``, its words' kernel expansions and its weighted spelling matches.

    ``coefficients`` covers all landmarks; ``spelling_weights`` covers the high-confidence toxic ones, which come first.
    """

    def __init__(
        self,
        landmarks: Landmarks,
        coefficients: np.ndarray,
        spelling_weights: np.ndarray,
        bias: float,
    ):
        self.landmarks = landmarks
        self.coefficients = coefficients.astype(np.float32)
        self.spelling_weights = spelling_weights
        self.bias = bias
        self.memo = WordCache(self._word_margins, pa.float64())

    def _word_margins(self, words: list[bytes]) -> list[float]:
        return self.landmarks.expansion(words, self.coefficients).tolist()

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each binary text. A text without words is scored as an empty sentence."""
        windows = extract_windows(
            texts, self.landmarks.words[: len(self.spelling_weights)]
        )
        max_margins = np.zeros(len(texts))
        has_words = np.diff(windows.text_offsets) > 0
        window_margins = windows.sums(
            self.memo(windows.vocabulary).to_numpy(), self.spelling_weights
        )
        max_margins[has_words] = np.maximum.reduceat(
            window_margins, windows.text_offsets[:-1][has_words]
        )
        return 0.5 + 0.5 * np.tanh(0.5 * SIGMOID_SLOPE * (max_margins + self.bias))


class FeatureMap:
    """Maps windows to SVM feature vectors: Nystrom word features followed by spelling features."""

    def __init__(self, toxic_words: Sequence[bytes], other_landmarks: Sequence[bytes]):
        self.insults = list(toxic_words)
        self.landmarks = Landmarks(
            list(dict.fromkeys([*toxic_words, *other_landmarks]))
        )
        self.whitening = self.landmarks.whitening()

    def of_windows(self, windows: WordWindows, starts: np.ndarray) -> np.ndarray:
        """Return one feature row per window, given the sorted positions of the windows' first words."""
        kernel_sums = np.zeros((len(starts), len(self.landmarks.words)), np.float32)
        offsets = np.arange(WINDOW_WORDS)
        for batch_start in range(0, len(starts), WINDOW_BATCH_SIZE):
            positions = (
                starts[batch_start : batch_start + WINDOW_BATCH_SIZE, None] + offsets
            )
            is_counted = (positions < len(windows.codes)) & (
                windows.novelty.take(positions, mode="clip") >= offsets
            )
            codes, inverse = np.unique(
                windows.codes[positions[is_counted]], return_inverse=True
            )
            kernel = self.landmarks.kernel(
                to_bytes_list(windows.vocabulary.take(codes))
            )[inverse]
            kernel_sums[batch_start : batch_start + len(positions)] = np.add.reduceat(
                kernel, np.flatnonzero(np.nonzero(is_counted)[1] == 0)
            )
        spelling_features, (word_pos, landmark_idx, weights) = (
            np.zeros((len(starts), len(self.insults)), np.float32),
            windows.spelled,
        )
        for offset in offsets:
            in_window = (windows.reach[word_pos] >= offset) & np.isin(
                word_pos - offset, starts
            )
            np.add.at(
                spelling_features,
                (
                    starts.searchsorted(word_pos[in_window] - offset),
                    landmark_idx[in_window],
                ),
                weights[in_window],
            )
        return np.hstack([kernel_sums @ self.whitening, spelling_features])

    def of_words(self, words: Iterable[bytes]) -> np.ndarray:
        """Return one feature row per word, treating each word as its own sentence."""
        windows = extract_windows(
            pa.array((word.decode("utf-16-le") for word in words), pa.binary()),
            self.insults,
        )
        return self.of_windows(windows, windows.text_offsets[:-1])

    def without_spellings(self, features: np.ndarray) -> np.ndarray:
        """Zero out the spelling features, keeping only the word features."""
        return features * (np.arange(features.shape[1]) < self.whitening.shape[1])

    def model(self, weights: np.ndarray, bias: float) -> ToxicityModel:
        """Build a model from fitted feature weights and bias."""
        word_weights, spelling_weights = np.split(weights, [self.whitening.shape[1]])
        return ToxicityModel(
            self.landmarks, self.whitening @ word_weights, spelling_weights, bias
        )


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float = SVM_COST
) -> tuple[np.ndarray, float]:
    """Return the weights and bias of a squared-hinge linear SVM, fitted by Newton's method (Keerthi and DeCoste, 2005)."""
    signed_features = np.column_stack(
        [features, np.ones(len(features), features.dtype)]
    )
    signed_features *= labels[:, None]
    weights, ridge = np.zeros(signed_features.shape[1]), np.eye(
        signed_features.shape[1]
    ) / (2 * cost)

    def compute_margins(w: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", signed_features, w)

    def compute_loss(w: np.ndarray) -> float:
        return w @ ridge @ w + np.square(np.maximum(1 - compute_margins(w), 0)).sum()

    while True:
        support = np.flatnonzero(compute_margins(weights) < 1)
        blocks = (
            signed_features[rows].astype(float) for rows in np.array_split(support, 8)
        )
        rhs = signed_features[support].sum(axis=0, dtype=float)
        step = (
            np.linalg.solve(sum(block.T @ block for block in blocks) + ridge, rhs)
            - weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=compute_loss
        )
        if compute_loss(next_weights) > compute_loss(weights) * (1 - 1e-6):
            return next_weights[:-1], next_weights[-1]
        weights = next_weights


class Trainer:
    """Fits a toxicity model on the sentences of a labelled sample."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        self.texts = texts
        self.toxic = toxic
        self.windows = extract_windows(texts, ())
        self.vocabulary, self.codes = (
            np.array(to_bytes_list(self.windows.vocabulary), dtype=object),
            self.windows.codes,
        )
        self.text_of_word = lengths_to_parent_indices(
            np.diff(self.windows.text_offsets)
        ).astype(np.int32)
        self.holder, self.held = self._distinct_pairs(self.text_of_word, self.codes)
        self.in_toxic, self.in_clean = (
            self._counts(self.held[toxic[self.holder] == label])
            for label in (True, False)
        )
        # Cap counts by the number of distinct preceding words, so near-duplicates do not inflate a word's toxicity.
        context_counts = self._counts(
            self._distinct_pairs(self.codes[:-1], self.codes[1:])[1]
        )
        self.in_toxic = np.minimum(self.in_toxic, context_counts + 1)

    def _distinct_pairs(
        self, keys: np.ndarray, word_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.column_stack([keys, word_codes]).view(np.int64).ravel()
        pairs.sort()
        return tuple(pairs[run_start_mask(pairs)].view(np.int32).reshape(-1, 2).T)

    def _counts(self, word_codes: np.ndarray) -> np.ndarray:
        return np.bincount(word_codes, minlength=len(self.vocabulary))

    def telling_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return discriminative words, frequent in toxic texts and rare in clean ones, and the strength of each.

        Selection is greedy: a text's weight is halved for each selected word it contains, so that every kind of
        toxic text is covered.
        """
        expected_counts = (
            (self.in_clean + 0.5) * self.in_toxic.sum() / self.in_clean.sum()
        )
        purity = (
            np.maximum(self.in_toxic - 1, 0) / (self.in_toxic + 4 * expected_counts)
        ) ** 4
        is_eligible = self.toxic[self.holder] & (
            purity[self.held] > 0.01 * purity.max()
        )
        text_idx, (candidates, candidate_idx) = self.holder[is_eligible], np.unique(
            self.held[is_eligible], return_inverse=True
        )
        text_weights = np.ones(len(self.toxic))
        candidate_scores = purity[candidates]
        selected = []
        for _ in range(min(N_TOXIC_LANDMARKS, len(candidates))):
            selected.append(
                np.argmax(
                    np.bincount(candidate_idx, text_weights[text_idx])
                    * candidate_scores
                )
            )
            candidate_scores[selected[-1]] = -1
            text_weights[text_idx[candidate_idx == selected[-1]]] /= 2
        return (
            candidates[selected],
            (purity * np.log1p(self.in_toxic))[candidates[selected]],
        )

    def beyond_doubt(self, word_codes: np.ndarray) -> np.ndarray:
        """Keep high-confidence toxic words: those in no clean text and in more toxic texts than chance would explain."""
        expected_false_positives = np.mean(self.toxic[self.holder]) ** self.in_toxic[
            word_codes
        ] * len(self.vocabulary)
        return word_codes[
            (self.in_clean[word_codes] == 0) & (expected_false_positives < 0.1)
        ]

    def look_alikes(self, toxic_codes: np.ndarray) -> np.ndarray:
        """Return the remaining words of clean texts, sorted by descending similarity to any word in ``toxic_codes``."""
        clean_codes = np.setdiff1d(np.flatnonzero(self.in_clean), toxic_codes)
        blocks = Landmarks(self.vocabulary[toxic_codes]).kernel_blocks(
            self.vocabulary[clean_codes]
        )
        similarity = np.concatenate(
            [np.empty(0), *(block.max(axis=1) for block in blocks)]
        )
        return clean_codes[np.argsort(-similarity, kind="stable")]

    def labelled_windows(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-margin window of each toxic text, and hard negatives from clean texts and sentences."""

        def argmax_per_group(
            starts: np.ndarray, is_group_start: np.ndarray
        ) -> np.ndarray:
            group_starts = np.flatnonzero(is_group_start)
            group_ids = np.cumsum(is_group_start) - 1
            max_idx = np.flatnonzero(
                margins[starts]
                == np.maximum.reduceat(margins[starts], group_starts)[group_ids]
            )
            return starts[max_idx[max_idx.searchsorted(group_starts)]]

        top_per_sentence = argmax_per_group(
            np.flatnonzero(self.windows.opens),
            self.windows.reach[self.windows.opens] == 0,
        )
        top_per_text = argmax_per_group(
            top_per_sentence, run_start_mask(self.text_of_word[top_per_sentence])
        )
        is_toxic = self.toxic[self.text_of_word]
        clean_starts = top_per_sentence[~is_toxic[top_per_sentence]]
        # Deduplicate by margin so that copies of one sentence do not crowd out other sentences.
        hard_negatives = clean_starts[
            np.unique(-margins[clean_starts], return_index=True)[1][
                :CLEAN_SENTENCES_PER_STEP
            ]
        ]
        return top_per_text[is_toxic[top_per_text]], np.union1d(
            top_per_text[~is_toxic[top_per_text]], hard_negatives
        )

    def worst_words(self, starts: np.ndarray, word_margins: np.ndarray) -> np.ndarray:
        """Return the word with the highest margin in each window."""
        positions = np.minimum(
            starts[:, None] + np.arange(WINDOW_WORDS), len(self.codes) - 1
        )
        in_window = positions - self.windows.reach[positions] <= starts[:, None]
        top_offsets = np.where(
            in_window, word_margins[self.codes[positions]], -np.inf
        ).argmax(axis=1)
        return self.vocabulary[self.codes[starts + top_offsets]]

    def toxic_examples(
        self, feature_map: FeatureMap, starts: np.ndarray, word_margins: np.ndarray
    ) -> np.ndarray:
        """Build positive training examples, augmented so that each part of the kernel also works on its own.

        Word features alone must detect each toxic window and each high-confidence toxic word. Spelling features must
        detect such a word with two inserted letters among a window's harmless words. Both parts together are trained
        on each window with one letter inserted into its highest-margin word.
        """
        top_words = self.worst_words(starts, word_margins)
        window_rows = feature_map.of_windows(self.windows, starts)
        context_rows = window_rows - feature_map.of_words(top_words)
        toxic_word_rows = feature_map.of_words(feature_map.insults)
        obfuscated_rows = feature_map.of_words(
            _obfuscate_words(feature_map.insults * N_OBFUSCATIONS, 2)
        )
        obfuscated_rows += feature_map.without_spellings(
            context_rows[np.arange(len(obfuscated_rows)) % len(context_rows)]
            - obfuscated_rows
        )
        perturbed_rows = context_rows + feature_map.of_words(
            _obfuscate_words(top_words, 1)
        )
        return np.vstack(
            [
                feature_map.without_spellings(window_rows),
                feature_map.without_spellings(toxic_word_rows),
                obfuscated_rows,
                perturbed_rows,
            ]
        )

    def fit(self) -> ToxicityModel | None:
        """Alternate between labelling windows and fitting the SVM. Return None if no word separates the classes."""
        if not (self.in_toxic.max(initial=0) > 1 and self.in_clean.any()):
            return None
        toxic_codes, strengths = self.telling_words()
        confident_codes = self.beyond_doubt(toxic_codes)
        landmark_codes = np.append(
            toxic_codes, self.look_alikes(toxic_codes)[:N_CLEAN_LANDMARKS]
        )
        feature_map = FeatureMap(
            self.vocabulary[confident_codes], self.vocabulary[landmark_codes]
        )
        self.windows = extract_windows(self.texts, feature_map.insults)

        word_margins = np.bincount(toxic_codes, strengths, len(self.vocabulary))
        spelling_weights = np.zeros(len(confident_codes))
        clean_starts, model = np.empty(0, np.int64), None
        for _ in range(RELABEL_ROUNDS):
            release_freed_memory()
            if model:
                word_margins = model.landmarks.expansion(
                    self.vocabulary, model.coefficients
                )
                spelling_weights = model.spelling_weights
            toxic_starts, hard_negatives = self.labelled_windows(
                self.windows.sums(word_margins, spelling_weights)
            )
            clean_starts = np.union1d(clean_starts, hard_negatives)
            toxic_rows = self.toxic_examples(feature_map, toxic_starts, word_margins)
            labels = np.repeat([-1, 1], [len(clean_starts), len(toxic_rows)])
            model = feature_map.model(
                *fit_svm(
                    np.vstack(
                        [feature_map.of_windows(self.windows, clean_starts), toxic_rows]
                    ),
                    labels,
                )
            )
        return model


def _obfuscate_words(words: Iterable[bytes], n_letters: int) -> list[bytes]:
    """Insert ``n_letters`` random letters into each word."""
    rng, obfuscated = random.Random(SEED), []
    for word in (word.decode("utf-16-le") for word in words):
        for letter in rng.choices(string.ascii_lowercase, k=n_letters):
            position = rng.randint(1, max(len(word) - 1, 1))
            word = word[:position] + letter + word[position:]
        obfuscated.append(word.encode("utf-16-le"))
    return obfuscated


def _fit_sample(sample: pa.Table) -> pa.Table:
    """Fit on the whole size-limited sample. Return the model as one row, or an empty table if none can be fitted."""
    sample = sample.sort_by([("text_hash", "ascending"), ("label", "ascending")])
    model = Trainer(sample["text"].combine_chunks(), sample["label"].to_numpy()).fit()
    release_freed_memory()
    if model is None:
        return pa.table({})
    weights = {
        "coefficients": [model.coefficients],
        "spelling_weights": [model.spelling_weights],
    }
    return pa.table(
        {"landmarks": [model.landmarks.words], **weights, "bias": [model.bias]}
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a toxicity model on a sample of up to ``max_documents`` and ``max_bytes`` per class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels, ids and texts are ignored, texts are deduplicated,
    and an id with both labels is treated as toxic. If there is nothing to learn from, for example with only one
    class, the model scores every text 0.5.
    """
    doc_labels = summarize(
        labels.where("toxic IN (0, 1)"), ["doc_id"], "max(toxic) = 1 AS label"
    )
    labelled_keys = docs.selectExpr("doc_id", *TEXT_KEY_EXPRS).join(
        doc_labels, "doc_id"
    )
    sample = sample_texts(
        docs, labelled_keys, max_documents, max_bytes
    ).rows.withColumn("text", col("text").cast("binary"))
    schema = "landmarks array<binary>, coefficients array<float>, spelling_weights array<double>, bias double"
    model_rows = sample.groupBy().applyInArrow(_fit_sample, schema).collect()
    landmarks, *weights, bias = model_rows[0] if model_rows else ([], [], [], 0.0)
    return ToxicityModel(Landmarks(landmarks), *map(np.array, weights), bias)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    shared_model = share(docs.sparkSession, model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [
                shared_model.value.scores(texts[chunk])
                for chunk in slice_by_text_bytes(texts, TEXT_BATCH_BYTES)
            ]
        )
        release_freed_memory()
        return pa.array(scores)

    return score(col("text").cast("binary"))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label, which is 1 if the score is at least ``threshold``, else 0.

    The score depends only on the text, which is never truncated. A null or empty text is scored as an empty sentence.
    Duplicate rows and null ids are preserved.
    """
    scored_df = docs.withColumn("score", _build_score_column(docs, model))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``."""
    return docs.where(_build_score_column(docs, model) < threshold)
