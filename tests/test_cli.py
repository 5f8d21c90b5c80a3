"""End-to-end CLI tests, from CSV ingestion to stored results."""

import shutil

import duckdb
import pytest

from tests.support import assert_same_rows, collect_sorted, run_sql, write_tables
from wardcast.cli import build_parser, main
from wardcast.models.forest import Forest
from wardcast.queries import features_sql
from wardcast.sources.schemas import RECORD_SCHEMAS
from wardcast.streaming.readings import get_triage_table


def test_csv_exported_by_duckdb_gives_same_results(ward_folder, store, tmp_path):
    for table in RECORD_SCHEMAS:
        duckdb.execute(
            f"COPY (FROM '{ward_folder}/{table}.parquet') TO '{tmp_path}/{table}.csv.gz' (HEADER)"
        )
    tables_dir = str(tmp_path / "tables")
    assert main(["load-csv", "--source", str(tmp_path), "--output", tables_dir]) == 0
    shutil.copy(f"{ward_folder}/signal_specs.parquet", tables_dir)
    assert (
        main(
            ["query", "window_vitals", "--source", tables_dir, "--output", store.folder]
        )
        == 0
    )
    assert_same_rows(
        store.read("window_vitals"), run_sql(features_sql.WINDOW_VITALS, ward_folder)
    )


def test_refresh_updates_initially_empty_cohort(ward_folder, store, tmp_path):
    refresh_args = ["refresh", "--source", ward_folder, "--output", store.folder]
    assert main(refresh_args) == 1
    assert (
        main([*refresh_args, "--first", "--stays", write_tables(tmp_path / "none")])
        == main(refresh_args)
        == 0
    )
    assert_same_rows(
        store.below("cohort_tables").read("cohort"),
        run_sql(features_sql.FIRST_STAY_COHORT, ward_folder),
    )


def test_stream_processes_available_data_and_stops(spark, ward_folder, store):
    assert (
        main(["stream", "triage", "--source", ward_folder, "--output", store.folder])
        == 0
    )
    quarantined = get_triage_table(spark, store.path("triage"), "implausible").read()
    assert collect_sorted(quarantined, "valuenum") == [(39,), (251,), (float("inf"),)]


def test_grids_option_is_parsed_as_json():
    run_args = ["run", "--source", "a", "--output", "b", "--grids"]
    options = build_parser().parse_args(
        [*run_args, '{"forest": {"max_depth": [3, null]}}']
    )
    assert options.grids == {Forest: {"max_depth": [3, None]}}
    with pytest.raises(SystemExit):
        build_parser().parse_args([*run_args, '{"hedge": {}}'])
