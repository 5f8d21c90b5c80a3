"""Test transfer plans against brute-force search and resharding as a lossless round trip. All texts are synthetic."""

import random
import zlib
from collections import Counter
from itertools import product
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import sort_rows, edge_case_rows, random_text
from tests.support import get_data_folder, collect_sorted
from wardcast.errors import MissingTableError
from wardcast.llm import sharding
from wardcast.llm.queries import balanced_shards
from wardcast.llm.sharding import ShardedCorpus, equal_capacities
from wardcast.llm.transfers import SiteTopology, plan_transfers

CONFLICTING_COLUMNS = (
    "shard",
    "slot",
    "size",
    "path",
    "row",
    "split",
    "document",
    "doc",
    "_metadata",
    "a.b",
)


def totals(pairs):
    sums = Counter()
    for key, amount in pairs:
        sums[key] += amount
    return sums


@pytest.mark.parametrize("seed", range(40))
def test_transfer_plan_has_minimum_cost(seed):
    rng = random.Random(seed)
    sizes = Counter(rng.choices(range(4), k=6))
    capacities = list(
        map(Counter(rng.choices(range(3), k=rng.randint(6, 8))).__getitem__, range(3))
    )
    site_costs = {pair: rng.randint(1, 9) for pair in product(range(3), repeat=2)}
    topology = SiteTopology(lambda shard: shard % 3, lambda *pair: site_costs[pair])

    def transfer_cost(source, target):
        return site_costs[source % 3, target % 3] * (source != target)

    feasible = (
        placement
        for placement in product(range(3), repeat=6)
        if all(placement.count(n) <= capacities[n] for n in range(3))
    )
    plan = plan_transfers(sizes, capacities, topology)
    assert sum(n * transfer_cost(*endpoints) for *endpoints, n in plan) == min(
        sum(map(transfer_cost, sizes.elements(), placement)) for placement in feasible
    )
    assert totals((source, n) for source, _, n in plan) == sizes
    assert totals((target, n) for _, target, n in plan) <= Counter(
        dict(enumerate(capacities))
    )


def test_large_plan_moves_only_surplus_and_prefers_same_site():
    rng = random.Random(1)
    sizes = {shard: rng.randrange(10**10) for shard in range(20_000)}
    capacities = equal_capacities(sum(sizes.values()), 25_000)
    plan = plan_transfers(sizes, capacities, SiteTopology(lambda shard: shard % 7))
    surplus = [
        sizes.get(shard, 0) - capacity for shard, capacity in enumerate(capacities)
    ]
    assert sum(n for source, target, n in plan if source != target) == sum(
        max(n, 0) for n in surplus
    )
    assert sum(n for source, target, n in plan if source % 7 != target % 7) == sum(
        max(sum(surplus[site::7]), 0) for site in range(7)
    )
    with pytest.raises(ValueError, match="do not fit"):
        plan_transfers(sizes, capacities[1:])


def make_corpus(spark, folder, *files):
    """Build a corpus with one Parquet file per list of (id, text) rows, small row groups and conflicting columns."""
    folder.mkdir()
    for file_index, rows in enumerate(files):
        ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
        texts = pa.array([text for _, text in rows], pa.string())
        extra_columns = dict.fromkeys(
            CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
        )
        pq.write_table(
            pa.table({"doc_id": ids, "text": texts, **extra_columns}),
            folder / f"part {file_index}.parquet",
            40,
        )
    return ShardedCorpus.of_files(spark, str(folder))


def shards_of(corpus):
    """Return the (doc_id, size) pairs of each shard, ordered by slot."""
    shards = {}
    for shard, slot, *document in collect_sorted(
        corpus.read().select("shard", "slot", "document.doc_id", "size")
    ):
        assert slot == len(shards.setdefault(shard, []))
        shards[shard].append(tuple(document))
    return shards


def get_manifest_paths(corpus):
    return {
        Path(unquote(path).removeprefix("file:"))
        for (path,) in collect_sorted(corpus.manifest, "path")
    }


def test_reshard_up_and_down_rewrites_only_files_that_lose_rows(
    spark, tmp_path, monkeypatch, configured
):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 16)
    monkeypatch.setattr(sharding, "FILES_AT_ONCE", 8)
    rng, ids = random.Random(2), iter(range(10**6))
    files = [
        [(next(ids), random_text(rng, rng.randint(1, 20))) for _ in range(n)]
        for n in (30, 500, 70, 200)
    ]
    with configured("spark.sql.files.maxPartitionBytes", "8k"):
        versions = [make_corpus(spark, tmp_path / "in", *files)]
        for n_shards in (6, 2):
            versions.append(versions[-1].reshard(n_shards, str(tmp_path / "out")))
    four_shards, six_shards, two_shards = map(shards_of, versions)

    assert [[doc_id for doc_id, _ in four_shards[shard]] for shard in range(4)] == [
        [doc_id for doc_id, _ in files[i]] for i in (1, 3, 2, 0)
    ]
    all_documents = sorted(sum(four_shards.values(), []))
    total_size = sum(size for _, size in all_documents)
    max_size = max(size for _, size in all_documents)
    for before, after in ((four_shards, six_shards), (six_shards, two_shards)):
        assert sorted(sum(after.values(), [])) == all_documents
        for shard, documents in after.items():
            assert sum(size for _, size in documents) == pytest.approx(
                total_size / len(after), abs=1.5 * max_size
            )
            assert all(
                current == previous
                for current, previous in zip(documents, before.get(shard, ()))
            )
    assert {
        path.name
        for path in get_manifest_paths(versions[0]) & get_manifest_paths(versions[1])
    } == {"part 0.parquet", "part 2.parquet"}
    assert all(
        path.exists() for version in versions for path in get_manifest_paths(version)
    )
    assert shards_of(ShardedCorpus.open(spark, str(tmp_path / "out"))) == two_shards


def test_shards_within_capacity_are_not_rewritten(spark, tmp_path):
    corpus = make_corpus(spark, tmp_path / "in", [(1, "a"), (2, "bb")], [(3, None)])
    resharded = corpus.reshard([100, 8, 100], str(tmp_path / "out"))
    assert get_manifest_paths(resharded) == get_manifest_paths(corpus) and shards_of(
        resharded
    ) == {0: [(1, 9), (2, 10)], 1: [(3, 8)]}


def test_read_prunes_files_by_shard_and_overwritten_files_are_detected(spark, tmp_path):
    corpus = make_corpus(
        spark, tmp_path / "in", [(1, "a"), (2, "bb")], [(3, "ccc")], [(4, None)]
    )
    shard_df = corpus.read([1, 99])
    assert (
        collect_sorted(shard_df.select("document.doc_id", "shard", "slot"))
        == [(3, 1, 0)]
        and len(shard_df.inputFiles()) == 1
    )
    assert corpus.read([]).isEmpty() and corpus.changed_files().isEmpty()
    for file_index, row_indices in ((0, [1, 0]), (2, [0, 0])):
        path = tmp_path / "in" / f"part {file_index}.parquet"
        pq.write_table(pq.read_table(path).take(row_indices), path)
    assert collect_sorted(corpus.changed_files(), "shard") == [(0,), (2,)]


def test_reshard_preserves_edge_case_rows_and_duplicates(spark, tmp_path):
    rows = [
        *edge_case_rows("bal"),
        (7, "mí " * 1_000_000),
        *[(8, "the same " * 200)] * 3_000,
    ]
    resharded = make_corpus(spark, tmp_path / "in", rows, []).reshard(
        10, str(tmp_path / "out")
    )
    assert collect_sorted(resharded.read().select("document.*")) == sort_rows(
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows
    )
    assert max(map(len, shards_of(resharded).values())) < 600


def test_empty_corpus_stays_empty_and_failed_run_publishes_nothing(
    spark, tmp_path, monkeypatch
):
    empty_corpus = make_corpus(spark, tmp_path / "in", [])
    assert empty_corpus.reshard(3, str(tmp_path / "out")).read().count() == 0
    monkeypatch.setattr(sharding, "_manifest", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        empty_corpus.reshard(3, str(tmp_path / "failed"))
    with pytest.raises(MissingTableError):
        ShardedCorpus.open(spark, str(tmp_path / "failed"))


def test_report_lists_every_document_in_size_balanced_shards(spark):
    folder = get_data_folder("sf0.01")
    docs = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    report = balanced_shards(spark, folder).toPandas()
    texts = {row["doc_id"]: row["text"].encode() for row in docs}
    expected = sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert sorted(zip(report.doc_id, report["size"], report.text_crc32)) == expected
    sizes = report.groupby("shard")["size"].sum()
    assert (
        sizes.index.tolist() == list(range(24))
        and (sizes - sizes.mean()).abs().max() <= report["size"].max()
    )
    assert (report.groupby("shard").slot.rank() == report.slot + 1).all()
