"""Predefined reports that run each operator with its production settings over the full tables in a folder.

Where an operator returns texts or token ids, the report contains a digest of them instead.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.sql import array_literal, literal
from wardcast.llm.alignment import align_tokens
from wardcast.llm.corpus import read_table
from wardcast.llm.decontamination import benchmark_overlap
from wardcast.llm.language_id import fit_language_model, identify_languages
from wardcast.llm.line_dedup import dedup_lines
from wardcast.llm.packing import TokenEncoder, pack_documents
from wardcast.llm.secret_scan import STRONG_DETECTORS, scan_secrets
from wardcast.llm.sharding import ShardedCorpus
from wardcast.llm.simhash import near_duplicate_groups
from wardcast.llm.substring_dedup import dedup_substrings
from wardcast.llm.token_bytes import ByteLevelVocabulary, PieceVocabulary, Vocabulary
from wardcast.llm.token_links import link_statistics, count_token_pairs
from wardcast.llm.topk_search import top_k
from wardcast.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from wardcast.llm.url_filters import RULE_SCHEMA, classify_urls
from wardcast.llm.vectors import quantize
from wardcast.llm.whitening import fit_whitening, whiten, with_deviation
from wardcast.sources.files import join_path
from wardcast.sources.scratch import materialize, new_scratch_path
from wardcast.sources.tables import create_small_df

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# The two tokenizers used for token alignment.
BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Holdout sets, excluded from training so that each classifier's accuracy can be evaluated on them.
TOXICITY_HOLDOUT_FILTER = "crc32(CAST(doc_id AS STRING)) % 3 = 1"
LANGUAGE_HOLDOUT_FILTER = "crc32(CAST(doc_id AS STRING)) % 5 = 0"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

EMBEDDING_SCALE = 1024
QUERY_ID_STEP = 100

WHITENING_SCALE = 256
WHITENED_COMPONENTS = 4

N_SHARDS = 24


def load_production_encoder(tokenizer_folder: str | None = None) -> TokenEncoder:
    """Load the tokenizer used for sequence packing. The folder defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return TokenEncoder(path, END_OF_DOCUMENT_ID, by_word=True)


def load_production_vocabularies(
    tokenizer_folder: str | None = None,
) -> tuple[Vocabulary, Vocabulary]:
    """Load the two vocabularies used for token alignment. The folder defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return ByteLevelVocabulary(
        os.path.join(folder, BYTE_LEVEL_TOKENIZER_FILE)
    ), PieceVocabulary(os.path.join(folder, SENTENCEPIECE_MODEL_FILE))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so that readers can verify their token ids."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "* EXCEPT (doc_id, start, length)",
    )


def fit_production_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return fit_toxicity_model(docs, labels.where(f"NOT {TOXICITY_HOLDOUT_FILTER}"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return with_checksums(
        pack_documents(
            read_table(spark, folder, "documents"), load_production_encoder()
        )
    ).drop("ids")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    deduplicated = dedup_lines(read_table(spark, folder, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the holdout set."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, fit_production_toxicity_model(docs, folder))
    return scored.selectExpr(
        "doc_id", f"{TOXICITY_HOLDOUT_FILTER} AS held_out", "score", "predicted"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed or blocked, along with the matching rule."""
    rules = create_small_df(
        spark, RULE_SCHEMA, (dict(zip(RULE_SCHEMA, rule)) for rule in URL_RULES)
    )
    return classify_urls(read_table(spark, folder, "pages"), rules).drop("url")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding, by inner product after quantization."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", EMBEDDING_SCALE).alias("vector")
    )
    return top_k(vectors.where(f"vec_id % {QUERY_ID_STEP} = 0"), vectors)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the high-confidence matches."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = [detector.kind for detector in STRONG_DETECTORS]
    return scan_secrets(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(spans, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans('filter(spans, span -> span.strong)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    overlap = benchmark_overlap(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids_expr = "array_sort(array_distinct(array_compact(CAST(matches.item_id AS ARRAY<STRING>))))"
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        f"CAST(size({item_ids_expr}) AS BIGINT) AS n_items",
        f"sha2(array_join({item_ids_expr}, ','), 256) AS items_sha256",
        "contaminated",
    )


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many bytes of each document duplicate an earlier one, and a digest of the remaining text."""
    return dedup_substrings(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and whether it is in the holdout set."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.where(f"NOT {LANGUAGE_HOLDOUT_FILTER}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{LANGUAGE_HOLDOUT_FILTER} AS held_out", "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Reshard the documents into 24 shards of near-equal byte size, then read back each document's shard and slot."""
    corpus = ShardedCorpus.of_files(spark, join_path(folder, "documents.parquet"))
    return (
        corpus.reshard(N_SHARDS, new_scratch_path(spark, "shards"))
        .read()
        .selectExpr(
            "document.doc_id",
            "size",
            "crc32(coalesce(document.text, '')) AS text_crc32",
            "'bytes' AS law",
            "shard",
            "slot",
            "int(NULL) AS grown_shard",
        )
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quantized embedding's four leading whitened components and its exact distance from the mean.

    ``deviation`` is null when it overflows 64 bits, as happens on large tables. ``exact_deviation`` retains the value.
    """
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", WHITENING_SCALE).alias("vector")
    )
    model = fit_whitening(vectors, WHITENED_COMPONENTS)
    whitened = whiten(with_deviation(vectors, model), model)
    return whitened.selectExpr(
        "vec_id", "exact_deviation", "posexplode(whitened) AS (at, whitened)"
    ).selectExpr(
        "vec_id",
        "at + 1 AS component",
        f"{literal(model.n)} AS n",
        "try_cast(exact_deviation AS BIGINT) AS deviation",
        "whitened",
        f"{array_literal(model.explained, 'double')}[at] AS explained",
        f"{literal(model.identity_error)} AS identity_error",
        "exact_deviation",
    )


def aligned_tokenizations(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizations of each document and report how frequent its token pairs are in the corpus."""
    aligned = align_tokens(
        read_table(spark, folder, "documents"), *load_production_vocabularies()
    )
    digest_expr = "IF(n_groups > 0, sha2(groups, 256), '') AS groups_sha256"
    alignments = materialize(aligned.selectExpr("* EXCEPT (groups)", digest_expr))
    link_stats = link_statistics(alignments, materialize(count_token_pairs(alignments)))
    return link_stats.selectExpr("* EXCEPT (groups_sha256)", "groups_sha256")
