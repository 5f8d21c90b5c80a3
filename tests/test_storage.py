"""Tests for source tables, stage tables, CSV and incremental tables."""

import gzip
import random
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, at, frame, collect_sorted
from wardcast.errors import (
    MissingWindowMetadataError,
    MissingTableError,
    SchemaMismatchError,
    WardcastError,
    WindowMismatchError,
)
from wardcast.operators.features import get_predictor_names
from wardcast.operators.profile import profile_columns
from wardcast.sources import files, scratch
from wardcast.sources.incremental import AppendTable, KeyedTable
from wardcast.sources.tables import SourceTables

# Synthetic strings that exercise quoting, escaping and whitespace edge cases.
EDGE_CASE_STRINGS = [
    "a,b",
    '"',
    '""x',
    "\\",
    '\\"',
    "two\nlines",
    "dos\r\nline",
    "end\r",
]
EDGE_CASE_STRINGS += [" padded ", " ", "NULL", "#", "é😀", "x" * 20_000]
PATIENTS_SCHEMA = {"subject_id": "bigint", "gender": "string", "anchor_age": "bigint"}


def test_error_names_missing_table_or_column(spark, tmp_path):
    pq.write_table(
        pa.table({"subject_id": [1], "gender": ["F"]}), tmp_path / "patients.parquet"
    )
    sources = SourceTables(spark, str(tmp_path))
    with pytest.raises(SchemaMismatchError, match="patients lacks .* anchor_age"):
        sources.read("patients")
    with pytest.raises(MissingTableError, match="risk_scores"):
        sources.read("risk_scores")


def test_read_casts_to_declared_schema_and_converts_timestamps_to_utc(spark, tmp_path):
    start_times = pa.array(
        [datetime(2024, 11, 3, 6, 30, 0, 1, UTC)], pa.timestamp("us", "UTC")
    )
    columns = {
        "extra": ["x"],
        "starttime": start_times,
        "stay_id": pa.array([1], pa.int32()),
        "itemid": [2],
    }
    pq.write_table(pa.table(columns), tmp_path / "inputevents.parquet")
    df = SourceTables(spark, str(tmp_path)).read("inputevents")
    assert df.dtypes == [
        ("stay_id", "bigint"),
        ("itemid", "bigint"),
        ("starttime", "timestamp_ntz"),
    ]
    assert collect_sorted(df) == [(1, 2, datetime(2024, 11, 3, 6, 30, 0, 1))]


def test_reads_orc_and_catalog_sources(spark, ward, tmp_path):
    patients_df = ward.sources.read("patients")
    patients_df.write.orc(str(tmp_path / "patients.orc"))
    patients_df.createOrReplaceGlobalTempView("patients")
    assert_same_rows(
        SourceTables(spark, str(tmp_path), "orc").read("patients"), patients_df
    )
    assert_same_rows(
        SourceTables(spark, "global_temp", "catalog").read("patients"), patients_df
    )


def test_materialize_writes_parquet_to_scratch_root(spark, ward):
    materialized_df = scratch.materialize(ward.matrix())
    assert (
        scratch.get_scratch_root(spark).removeprefix("file:")
        in materialized_df.inputFiles()[0]
    )
    assert (get_predictor_names(materialized_df), collect_sorted(materialized_df)) == (
        get_predictor_names(ward.matrix()),
        collect_sorted(ward.matrix()),
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WardcastError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_read_validates_window_metadata_even_for_empty_table(spark, store):
    store.write("stamped", spark.range(0), observation_window_hours=6)
    store.write("plain", spark.range(3))
    assert store.read("stamped", 6).count() == 0
    error_cases = [
        ("stamped", 12, WindowMismatchError),
        ("plain", 6, MissingWindowMetadataError),
        ("absent", 6, MissingTableError),
    ]
    for name, hours, error in error_cases:
        with pytest.raises(error):
            store.read(name, hours)


def test_failed_write_preserves_previous_version_and_removes_partial_output(
    spark, store
):
    store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        store.write(
            "numbers",
            spark.range(9)
            .coalesce(1)
            .selectExpr("IF(id = 8, raise_error('stopped'), id) AS id"),
        )
    assert store.read("numbers").count() == 3
    assert len(list(Path(store.path("numbers")).glob("v*"))) == 1


def test_overwrite_retains_previous_version(spark, store):
    for n_rows in (3, 5):
        store.write("numbers", spark.range(n_rows))
    versions = sorted(Path(store.path("numbers")).glob("v*"))
    assert [spark.read.parquet(str(path)).count() for path in versions] == [3, 5]
    assert store.read("numbers").count() == 5


@pytest.mark.parametrize("last_write", ["_stamp.json", "_versions"])
@pytest.mark.parametrize("torn", [False, True])
def test_table_stays_readable_after_crash_at_any_overwrite_step(
    spark, store, monkeypatch, last_write, torn
):
    store.write("numbers", spark.range(3))
    original_write_record = files.write_record

    def write_or_crash(spark, location, record):
        if last_write not in location:
            return original_write_record(spark, location, record)
        if torn:
            Path(location).write_text('{"fol')
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(files, "write_record", write_or_crash)
        store.write("numbers", spark.range(5))
    assert store.read("numbers").count() == 3
    assert (
        store.write("numbers", spark.range(7)).count()
        == store.read("numbers").count()
        == 7
    )


def test_record_log_returns_length_and_last_record(spark, tmp_path):
    log = files.RecordLog(spark, str(tmp_path))
    for number in range(10):
        assert len(log) == number
        log.append({"number": number})
        assert log.last() == {"number": number}


def test_table_with_truncated_metadata_is_treated_as_missing(spark, store):
    spark.range(3).write.parquet(store.path("numbers"))
    Path(store.path("numbers"), "_stamp.json").write_text('{"start": 1, "sch')
    with pytest.raises(MissingTableError):
        store.read("numbers")


def test_profile_counts_code_points_and_treats_signed_zeros_as_equal(spark):
    df = frame(
        spark,
        "text string, number double",
        [("é😀", 0.0), ("é😀", -0.0), ("É😀", None), (None, 1.0)],
    )
    assert collect_sorted(profile_columns(df)) == [
        ("number", 4, 3, 2, None),
        ("text", 4, 3, 2, 6),
    ]
    assert collect_sorted(profile_columns(df.limit(0))) == [
        ("number", 0, 0, 0, None),
        ("text", 0, 0, 0, 0),
    ]


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), {"id": "bigint"})
    assert collect_sorted(table.read()) == []
    for load_id in ("2024-01-01/a b", "other", "2024-01-01/a b"):
        table.append(spark.range(1), load_id)
    assert collect_sorted(table.read()) == [(0,), (0,)]


def test_upserts_survive_compaction_replays_and_failed_loads(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), {"id": "bigint", "load": "bigint"}, ["id"], 3
    )
    expected = {}
    for load_id, keys in enumerate(
        [range(60), range(4, 80), range(5, 7), range(0), range(1, 3)]
    ):
        table.upsert(
            spark.range(keys.start, keys.stop).selectExpr("id", f"{load_id} AS load"),
            str(load_id),
        )
        table.upsert(spark.range(9).selectExpr("id", "-1 AS load"), "0")
        expected |= dict.fromkeys(keys, load_id)
        assert collect_sorted(table.read()) == sorted(expected.items())
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(9).selectExpr(
                "id", "IF(id = 8, raise_error('stopped'), 9) AS load"
            ),
            "failing",
        )
    assert collect_sorted(table.read()) == sorted(expected.items())
    assert not table.has_load("failing") and len(table.superseded_folders()) == 1
    result_df = table.lookup(spark.range(5, 6))
    buckets_read = {
        Path(file).parent.name
        for file in result_df.inputFiles()
        if tmp_path.name in file
    }
    assert collect_sorted(result_df) == [(5, 2)] and len(buckets_read) == 1


def test_bucket_count_grows_with_table_to_bound_lookup_scan_size(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        {"id": "bigint", "note": "string"},
        ["id"],
        bucket_bytes=60_000,
    )
    expected, bucket_counts = {}, []
    for load_id, keys in enumerate(
        [range(100), range(50, 9_000), range(3), range(8_000, 22_000)]
    ):
        updates_df = spark.range(keys.start, keys.stop).selectExpr(
            "id", f"sha2(concat(id, '-{load_id}'), 256) AS note"
        )
        snapshot_df = table.read()
        snapshot_count = len(expected)
        table.upsert(updates_df, str(load_id))
        expected |= dict(updates_df.collect())
        bucket_counts.append(table.layout().n_buckets)
        result_df = table.lookup(spark.range(70, 71))
        files_read = [
            Path(file.removeprefix("file://"))
            for file in result_df.inputFiles()
            if tmp_path.name in file
        ]
        assert (
            collect_sorted(result_df) == [(70, expected[70])]
            and sum(file.stat().st_size for file in files_read) < 70_000
        )
        assert snapshot_df.count() == snapshot_count
    assert bucket_counts[0] < bucket_counts[1] == bucket_counts[2] < bucket_counts[3]
    assert collect_sorted(table.read()) == sorted(expected.items()) and all(
        map(table.has_load, "0123")
    )


def test_index_is_rebuilt_only_when_rows_change(spark, tmp_path):
    base_rows = [(1, 5, None), (2, 6, 7)]
    moved_null_rows = [(1, None, 5), (2, 6, 7)]
    for rows, n_superseded in [
        (base_rows, 0),
        (base_rows[::-1], 0),
        (moved_null_rows, 1),
        (base_rows, 2),
        (base_rows[:1], 3),
    ]:
        index = KeyedTable.index_of(
            frame(spark, "id bigint, a bigint, b bigint", rows), str(tmp_path), "id"
        )
        assert (
            collect_sorted(index.read()) == sorted(rows)
            and len(index.superseded_folders()) == n_superseded
        )
