"""Tests that streaming jobs match batch results regardless of arrival order, micro-batch size and restarts."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    get_data_folder,
    collect_sorted,
    run_sql,
)
from tests.ward import DOPAMINE, PULSE
from wardcast.errors import StreamConfigChangedError, CheckpointMismatchError
from wardcast.operators import readings
from wardcast.plans.study import Study
from wardcast.queries import features_sql, labels_sql, streams_sql
from wardcast.session import get_shuffle_partitions
from wardcast.settings import RiskBands, Windows
from wardcast.sources.incremental import BUCKET_COLUMN, AppendTable
from wardcast.sources.schemas import SCHEMAS
from wardcast.sources.scratch import get_scratch_root
from wardcast.streaming.labels import start_horizon_labels
from wardcast.streaming.live import Pace
from wardcast.streaming.readings import (
    LiveTotals,
    start_signal_stats,
    start_triage,
    get_triage_table,
)
from wardcast.streaming.risk import start_alert_counts, start_risk_scores

STREAMED_TABLES = (
    "chartevents",
    "labevents",
    "inputevents",
    "procedureevents",
    "risk_scores",
)
JOBS = {
    "triage": (start_triage, streams_sql.TRIAGE_COUNTS),
    "stats": (start_signal_stats, features_sql.SIGNAL_STATS),
    "labels": (start_horizon_labels, labels_sql.HORIZON_LABELS),
    "risk": (start_risk_scores, streams_sql.CURRENT_RISK_LIST),
    "alerts": (
        lambda study, *args: start_alert_counts(study.sources, *args),
        streams_sql.DAILY_ALERT_COUNTS,
    ),
}


@pytest.fixture(autouse=True)
def more_state_partitions_than_cores(spark, configured):
    with configured(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism + 3
    ):
        yield


def write_input_batch(
    source_dir: str, input_dir: Path, batch_index: int, n_batches: int
) -> None:
    """Write one random slice of each streamed table to `input_dir`. The first batch also includes the static tables."""
    for name in SCHEMAS if batch_index == 0 else STREAMED_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in STREAMED_TABLES:
            table = table.take(
                np.random.default_rng(8).permutation(len(table))[batch_index::n_batches]
            )
        (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(table, input_dir / f"{name}.parquet" / f"{batch_index}.parquet")


@pytest.mark.parametrize("job", JOBS)
def test_output_is_exactly_once_after_crash_following_first_commit(
    spark, tmp_path, monkeypatch, job
):
    (start_job, reference_sql), source_dir = JOBS[job], get_data_folder("sf0.001")
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    trigger = Pace(files_per_batch=1)
    original_commit = AppendTable._commit

    def commit_then_crash(table, df, load_id):
        original_commit(table, df, load_id)
        if load_id == "batch_0":
            raise RuntimeError("stopped")

    write_input_batch(source_dir, input_dir, 0, 3)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(AppendTable, "_commit", commit_then_crash)
        start_job(Study.at(spark, str(input_dir)), output_dir, trigger).drained()
    for batch_index in (1, 2):
        write_input_batch(source_dir, input_dir, batch_index, 3)
    result_df = start_job(
        Study.at(spark, str(input_dir)), output_dir, trigger
    ).drained()

    assert_same_rows(result_df, run_sql(reference_sql, source_dir))
    for index_name in (
        "cohort_by_stay",
        "cohort_by_admission",
        "demographics",
        "stays",
    ):
        assert len(list(Path(output_dir).glob(f"{index_name}/0*"))) <= 1
    for verdict in ("accepted", "implausible") if job == "triage" else ():
        written_counts_df = (
            get_triage_table(spark, output_dir, verdict)
            .read()
            .groupBy("feature_name")
            .count()
        )
        assert collect_sorted(written_counts_df) == collect_sorted(
            result_df.where(f"verdict = '{verdict}'"), "feature_name", "n_rows"
        )


def test_late_arriving_treatments_update_labels_in_running_stream(
    spark, ward_folder, tmp_path
):
    write_input_batch(ward_folder, tmp_path, 0, 1)
    stream = start_horizon_labels(
        Study.at(spark, str(tmp_path)),
        str(tmp_path / "output"),
        Pace(interval="1 second"),
    )

    def add_infusion_and_read_labels(hour):
        staging_path = tmp_path / "inputevents.parquet" / f"_{hour}.parquet"
        pq.write_table(
            make_arrow_table(SCHEMAS["inputevents"], [(61, DOPAMINE, at(hour))]),
            staging_path,
        )
        staging_path.rename(staging_path.with_name(f"{hour}.parquet"))
        # Wait twice: the first call can return on a file listing that started before the new file appeared.
        for _ in range(2):
            stream.query.processAllAvailable()
        return collect_sorted(
            stream.read().where("stay_id = 61 AND horizon_hours = 24"),
            "vasopressor_time",
            "eligible",
        )

    try:
        assert [add_infusion_and_read_labels(hour) for hour in (21, 15, 9)] == [
            [(None, 0)],
            [(at(15), 1)],
            [(at(9), 1)],
        ]
    finally:
        stream.query.stop()


def test_rejects_new_checkpoint_over_existing_output(spark, ward, tmp_path):
    start_alert_counts(ward.sources, str(tmp_path / "first")).drained()
    shutil.copytree(
        tmp_path / "first",
        tmp_path / "second",
        ignore=shutil.ignore_patterns("_checkpoint"),
    )
    with pytest.raises(CheckpointMismatchError):
        start_alert_counts(ward.sources, str(tmp_path / "second"))


@pytest.mark.parametrize("job", ["stats", "labels"])
def test_rejects_restart_with_changed_observation_window(ward, tmp_path, job):
    start_job, _ = JOBS[job]
    start_job(ward, str(tmp_path)).drained()
    with pytest.raises(StreamConfigChangedError, match="observation_hours|windows"):
        start_job(replace(ward, windows=Windows(observation_hours=4)), str(tmp_path))


def test_model_update_rescores_all_stays_without_new_readings(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    bands = RiskBands(0.1, 0.2)
    write_input_batch(get_data_folder("sf0.001"), input_dir, 0, 1)
    before = collect_sorted(
        start_risk_scores(Study.at(spark, str(input_dir)), output_dir).drained(),
        "stay_id",
        "probability",
    )
    trees_path = input_dir / "model_trees.parquet" / "0.parquet"
    pq.write_table(pq.read_table(trees_path)[::2], trees_path)

    study = Study.at(spark, str(input_dir))
    rescored_df = start_risk_scores(study, output_dir, bands=bands).drained()
    assert_same_rows(
        rescored_df,
        start_risk_scores(study, str(tmp_path / "fresh"), bands=bands).drained(),
    )
    after = collect_sorted(rescored_df, "stay_id", "probability")
    assert len(after) == len(before) > 0 and not set(after) & set(before)
    assert len(list(Path(output_dir).glob("signal_totals/0*"))) == 1


def test_rejects_restart_with_changed_risk_bands(ward, tmp_path):
    start_alert_counts(ward.sources, str(tmp_path)).drained()
    with pytest.raises(StreamConfigChangedError, match="bands"):
        start_alert_counts(ward.sources, str(tmp_path), bands=RiskBands(high=0.9))


@pytest.mark.usefixtures("no_broadcast")
def test_single_stay_batch_touches_one_bucket_per_table(
    spark, hospital_folder, tmp_path, monkeypatch
):
    write_input_batch(hospital_folder, tmp_path, 0, 1)
    stream = start_risk_scores(
        Study.at(spark, str(tmp_path)),
        str(tmp_path / "output"),
        Pace(interval="1 second"),
    )
    scanned_buckets = set()
    original_scan = AppendTable._scan
    scratch_root = Path(get_scratch_root(spark))

    def scan_spy(table, folders):
        scanned_buckets.update((table.folder, Path(folder).name) for folder in folders)
        return original_scan(table, folders)

    try:
        stream.query.processAllAvailable()
        n_readings_before = stream.read().where("stay_id = 2002").first().n_readings
        scratch_dirs_before = set(scratch_root.glob("scratch-*"))
        with monkeypatch.context() as patch:
            patch.setattr(AppendTable, "_scan", scan_spy)
            staging_path = tmp_path / "chartevents.parquet" / "_late.parquet"
            pq.write_table(
                make_arrow_table(SCHEMAS["chartevents"], [(2002, PULSE, at(4), 120)]),
                staging_path,
            )
            staging_path.rename(staging_path.with_name("late.parquet"))
            for _ in range(2):
                stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert (
        stream.read().where("stay_id = 2002").first().n_readings
        == n_readings_before + 1
    )
    assert (
        len(scanned_buckets) == 3
        and len({bucket for _, bucket in scanned_buckets}) == 1
    )
    assert (
        len(list((tmp_path / "output").glob(f"*/000000001-*/{BUCKET_COLUMN}=*"))) == 2
    )
    assert set(scratch_root.glob("scratch-*")) == scratch_dirs_before


@pytest.mark.parametrize("job", ["risk", "stats"])
def test_backlog_increases_task_count_not_task_size(
    spark, ward_folder, tmp_path, configured, monkeypatch, job
):
    (start_job, reference_sql), n_files = (
        JOBS[job],
        spark.sparkContext.defaultParallelism + 1,
    )
    for batch_index in range(n_files):
        write_input_batch(ward_folder, tmp_path, batch_index, n_files)
    task_counts, original_add = [], LiveTotals.add

    def add_spy(totals, batch_df, load_id):
        task_counts.append(batch_df.rdd.getNumPartitions())
        return original_add(totals, batch_df, load_id)

    monkeypatch.setattr(LiveTotals, "add", add_spy)
    with configured("spark.sql.files.maxPartitionBytes", "1m"):
        result_df = start_job(
            Study.at(spark, str(tmp_path)), str(tmp_path / "output")
        ).drained()
    assert task_counts == [2 * n_files]
    assert_same_rows(result_df, run_sql(reference_sql, ward_folder))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("job", ["risk", "stats"])
def test_backlog_join_scales_beyond_session_shuffle_partitions(
    spark, tmp_path, configured, monkeypatch, job
):
    (start_job, reference_sql), source_dir = JOBS[job], get_data_folder("sf0.001")
    rows_per_task = []
    original_join = readings.join_unsorted

    def join_spy(*args):
        joined_df = original_join(*args)
        rows_per_task.extend(
            n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        assert get_shuffle_partitions(spark) == 1
        return joined_df

    monkeypatch.setattr(readings, "join_unsorted", join_spy)
    monkeypatch.setattr("wardcast.streaming.live.ROWS_PER_PARTITION", 1_000)
    with configured("spark.sql.shuffle.partitions", 1), configured(
        "spark.sql.adaptive.enabled", "false"
    ):
        result_df = start_job(Study.at(spark, source_dir), str(tmp_path)).drained()
    assert max(rows_per_task) < 2_000 < sum(rows_per_task)
    assert_same_rows(result_df, run_sql(reference_sql, source_dir))
