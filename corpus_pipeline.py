"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
All stages except the last preserve the input schema, including extra columns regardless of their names.
Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardcast.llm.corpus import read_table
from wardcast.llm.decontamination import drop_contaminated
from wardcast.llm.line_dedup import dedup_lines
from wardcast.llm.packing import pack_documents
from wardcast.llm.queries import (
    load_production_encoder,
    fit_production_toxicity_model,
    with_checksums,
)
from wardcast.llm.simhash import drop_near_duplicates
from wardcast.llm.toxicity import drop_toxic
from wardcast.sources.scratch import materialize, release_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Texts are scored without truncation, and null or empty texts are kept. Duplicate rows are kept or dropped
    together. If the labels do not include both classes, no documents are dropped.
    """
    return drop_toxic(docs, fit_production_toxicity_model(docs, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each text and recompute ``n_chars`` if present.

    All rows are kept, including duplicates, and null or empty texts are unchanged. There is no limit on the number
    of lines per text. A boilerplate line is retained only in the document with the largest ID that contains it.
    """
    deduped_df = dedup_lines(docs, with_counts=False)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest document ID.

    Texts are fingerprinted without truncation. Null, empty and blank texts form a single group, and duplicate rows
    are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the ``benchmark`` table reaches the contamination threshold.

    Texts are searched without truncation, and null or empty texts are kept. Duplicate rows are kept or dropped
    together. If the benchmark is empty, no documents are dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into pieces that fill fixed-length sequences.

    A null or empty text yields only the EOS token, and a long text spans multiple sequences. Every row is packed,
    including duplicates and rows with a null ID.
    """
    return with_checksums(pack_documents(docs, load_production_encoder()))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory.

    Each intermediate table is deleted once the next is written, so at most two copies of the corpus exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return final_stage(spark, docs, sf_dir)
