"""Test SimHash fingerprints, edges and near-duplicate groups against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from tests.llm.texts import make_documents, sort_rows, edge_case_rows, random_text
from tests.support import collect_sorted
from wardcast.llm.components import connected_components
from wardcast.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def brute_force_groups(fingerprints, max_distance=3) -> list[frozenset]:
    groups = []
    for fingerprint in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any(
                ((fingerprint ^ member) % 2**64).bit_count() <= max_distance
                for member in group
            )
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            frozenset([fingerprint]).union(*matching_groups)
        ]
    return groups


def get_component_members(components_df) -> set[frozenset]:
    rows = components_df.collect()
    return {
        frozenset(node for node, label in rows if label == component)
        for component in {label for _, label in rows}
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    originals = [random_text(rng, 400) for _ in range(8)]
    edited = [
        f"{text.replace(' ', chr(11), 5)} {random_text(rng, n)}"
        for text in originals
        for n in (0, 1, 3, 20)
    ]
    texts = (
        originals
        + edited
        + [originals[0]] * 20
        + ["one", "One  two", "a b c", random_text(rng, 120_000)]
    )
    return (
        list(enumerate(texts))
        + edge_case_rows(random_text(rng, 30))
        + [(None, "nobody holds this text")]
    )


def test_groups_match_brute_force(spark, rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other in fingerprints
                    if other in group and other_id is not None
                ),
                default=None,
            ),
        )
        for group in brute_force_groups(fingerprint for _, fingerprint in fingerprints)
        for doc_id, fingerprint in fingerprints
        if fingerprint in group
    ]
    assert collect_sorted(
        near_duplicate_groups(make_documents(spark, rows))
    ) == sort_rows(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows, no_broadcast):
    docs = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    groups = brute_force_groups(reference_fingerprint(text) for _, text in rows)
    deduped_fingerprints = [
        reference_fingerprint(row.text) for row in deduped_df.collect()
    ]
    assert (
        any(len(group) > 1 for group in groups) and deduped_df.columns == docs.columns
    )
    assert [
        sum(fingerprint in group for fingerprint in deduped_fingerprints)
        for group in groups
    ] == [1] * len(groups)


@pytest.mark.parametrize(("max_distance", "tile_size"), [(3, 8192), (3, 4), (4, 8192)])
def test_fingerprint_components_match_brute_force(spark, max_distance, tile_size):
    rng = random.Random(8)

    def flip_bits(bits, count, width=64):
        return bits ^ sum(1 << position for position in rng.sample(range(width), count))

    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        flip_bits(bits, max_distance + i % 2) for i, bits in enumerate(fingerprints)
    ]
    fingerprints += [flip_bits(fingerprints[0], 6, width=24) for _ in range(200)]
    distinct = {to_signed_int64(bits) for bits in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in distinct], "fingerprint bigint"
    )
    expected = {
        group for group in brute_force_groups(distinct, max_distance) if len(group) > 1
    }
    assert (
        get_component_members(
            fingerprint_components(fingerprints_df, max_distance, tile_size)
        )
        == expected
    )


@pytest.mark.parametrize("links_at_once", [32, 10_000])
def test_long_path_and_star_graph_each_form_one_component(
    spark, configured, links_at_once
):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(2000, 1000 + n) for n in range(1000)]
        + [(-1, -1)]
    )
    random.Random(9).shuffle(edges)
    with configured("spark.sql.execution.arrow.maxRecordsPerBatch", "16"):
        components_df = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), links_at_once
        )
    assert get_component_members(components_df) == {
        frozenset(range(201)),
        frozenset(range(1000, 2001)),
    }


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
