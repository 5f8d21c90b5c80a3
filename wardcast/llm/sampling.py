"""Bounded, deterministic sampling of labelled texts for classifier training."""

import math
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from wardcast.sources.scratch import materialize
from wardcast.sources.tables import collect_bounded, create_small_df

MAX_LABELS = 2_000

# Key that identifies a text during sampling. The full text is joined back only for the selected keys.
TEXT_KEY_EXPRS = ("xxhash64(text) AS text_hash", "octet_length(text) AS n_bytes")


class Sample(NamedTuple):
    """The sampled rows (``label``, ``text_hash``, ``text``) and the total number of distinct texts per label."""

    rows: DataFrame
    population: dict


def sample_texts(
    docs: DataFrame,
    keys: DataFrame,
    max_rows: int,
    max_bytes: int,
    max_total_bytes: float = math.inf,
) -> Sample:
    """Sample up to ``max_rows`` distinct, untruncated texts per label, totalling at most ``max_bytes`` per label.

    ``keys`` has a ``label`` and the TEXT_KEY_EXPRS columns for each labelled document. Texts are selected in
    hash order, so the sample is independent of ids and partitioning. If all of a label's texts are too long,
    its shortest is used. Otherwise each label is capped at an equal share of ``max_total_bytes``. Null labels
    and null or empty texts are excluded.
    """
    valid_keys = keys.where("label IS NOT NULL AND n_bytes > 0").select(
        "label", "text_hash", "n_bytes"
    )
    keys = materialize(valid_keys.distinct())
    label_counts = keys.groupBy("label").count()
    count_rows = collect_bounded(label_counts, MAX_LABELS, "labels")
    population = dict(count_rows)
    count_lookup = create_small_df(
        docs.sparkSession, dict(label_counts.dtypes), map(Row.asDict, count_rows)
    )
    # Hashes are uniformly distributed, so only about 2 * max_rows keys per label pass this filter.
    prefiltered_keys = keys.join(broadcast(count_lookup), "label").where(
        f"(text_hash / pow(2, 64) + 0.5) * count <= {2 * max_rows}"
    )
    candidates = prefiltered_keys.select(*keys.columns).toArrow().sort_by("text_hash")

    max_bytes = min(max_bytes, max_total_bytes / max(len(population), 1))
    selected_indices = []
    shortest_by_label = {}
    rows_by_label = Counter()
    bytes_by_label = Counter()
    for i, (label, n_bytes) in enumerate(
        zip(candidates["label"].to_pylist(), candidates["n_bytes"].to_pylist())
    ):
        shortest_by_label[label] = min(
            shortest_by_label.get(label, (n_bytes, i)), (n_bytes, i)
        )
        if (
            rows_by_label[label] < max_rows
            and bytes_by_label[label] + n_bytes <= max_bytes
        ):
            selected_indices.append(i)
            rows_by_label[label] += 1
            bytes_by_label[label] += n_bytes
    selected_indices += [
        i for label, (_, i) in shortest_by_label.items() if not rows_by_label[label]
    ]

    selected_keys = docs.sparkSession.createDataFrame(
        candidates.take(pa.array(selected_indices, pa.int64()))
    )
    texts = docs.selectExpr(*TEXT_KEY_EXPRS, "text").join(
        broadcast(selected_keys), ["text_hash", "n_bytes"]
    )
    return Sample(texts.select("label", "text_hash", "text").distinct(), population)
