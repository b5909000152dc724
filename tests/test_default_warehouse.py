"""On a cluster, a shared warehouse is only required for databases stored in the warehouse."""

from __future__ import annotations

from pathlib import Path

import pytest

from sessionmill import plain_sql
from sessionmill.plans.ingest import queries as ingest
from sessionmill.plans.ingest.fleet import ingest_changed
from sessionmill.plans.ingest.loader import ingest_once
from sessionmill.plans.ingest.raw_table import open_raw_table
from sessionmill.plans.labelling import queries as labelling
from sessionmill.plans.reports import queries as reports
from sessionmill.plans.sessions import queries as sessions
from sessionmill.sources import catalog, scratch
from sessionmill.streaming import queries as streams
from sessionmill.streaming.ingest import stream_finished_logs
from sessionmill.streaming.runner import Schedule
from tests.support import (
    assert_same_rows,
    make_record,
    collect_rows,
    run_sql,
    collect_column,
    write_lines,
)

JOBS = [
    ingest.appended_rows,
    ingest.imported_partitions,
    ingest.ingest_changed_files,
    ingest.ingest_fleet,
    ingest.ingest_once,
    ingest.manual_upload,
    ingest.merge_scans_into_raw,
    labelling.label_sessions_end_to_end,
    labelling.logged_reply_labels,
    labelling.merge_reply_labels,
    labelling.requeue_changed_sessions,
    reports.refresh_daily_activity,
    sessions.erase_sensitive_sessions,
    streams.ingest_continuous,
    streams.stream_batch_progress,
    streams.stream_daily_activity,
    streams.stream_hourly_tokens,
    streams.stream_label_upserts,
    streams.stream_session_totals,
    streams.stream_unanswered_calls,
    streams.stream_work_periods,
]


@pytest.fixture(autouse=True)
def cluster(spark, monkeypatch) -> None:
    """Simulate a cluster session with a checkpoint directory and the default warehouse."""
    conf_overrides = {
        "spark.checkpoint.dir": scratch.get_shared_folder(spark),
        "spark.sql.warehouse.dir": f"file:{Path.cwd()}/spark-warehouse",
    }
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: conf_overrides.get(key) or original_get(key, *args),
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")


@pytest.fixture
def checkpoints(spark, cluster, tmp_path, monkeypatch) -> Path:
    """Place the checkpoint directory, and therefore scratch space, inside the warehouse."""
    checkpoint_dir = tmp_path / "spark-warehouse" / "shared"
    conf_overrides = {"spark.checkpoint.dir": f"file://{checkpoint_dir}/"}
    original_get = spark.conf.get
    monkeypatch.chdir(tmp_path)
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: conf_overrides.get(key) or original_get(key, *args),
    )
    monkeypatch.setattr(scratch, "_workspace", scratch._workspace.__wrapped__)
    return checkpoint_dir


def test_rejects_new_database_without_shared_warehouse(spark, database):
    with pytest.raises(ValueError, match="spark.sql.warehouse.dir"):
        open_raw_table(spark, database)
    assert not spark.catalog.databaseExists(database)


def test_rejects_database_in_default_warehouse(spark, database, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    catalog.create_database(
        spark, database, str(tmp_path / "spark-warehouse" / "logs.db")
    )
    with pytest.raises(ValueError, match="spark.sql.warehouse.dir"):
        open_raw_table(spark, database)


@pytest.mark.parametrize("job", JOBS)
def test_scratch_job_runs_without_shared_warehouse(spark, awkward_dir, job):
    _, expected = run_sql(awkward_dir, plain_sql.build_statement(job.__name__))
    assert expected
    assert_same_rows(collect_rows(job(spark, awkward_dir)), expected)


@pytest.mark.parametrize(
    "job",
    [
        ingest.imported_partitions,
        labelling.logged_reply_labels,
        streams.stream_label_upserts,
    ],
)
def test_allows_scratch_space_in_default_warehouse(
    spark, awkward_dir, checkpoints, job
):
    _, expected = run_sql(awkward_dir, plain_sql.build_statement(job.__name__))
    assert expected
    assert_same_rows(collect_rows(job(spark, awkward_dir)), expected)
    assert any(checkpoints.rglob("run-*/**/*.parquet"))


def test_rejects_database_in_sibling_of_checkpoint_dir(spark, database, checkpoints):
    catalog.create_database(spark, database, f"{checkpoints}_logs.db")
    with pytest.raises(ValueError, match="spark.sql.warehouse.dir"):
        open_raw_table(spark, database)


def test_incremental_ingest_runs_without_shared_warehouse(spark, tmp_path):
    database = scratch.create_scratch_database(spark)
    log_path = tmp_path / "projects" / "shop" / "s1.jsonl"
    for uuids in ("a", "ab"):
        write_lines(log_path, *[make_record("user", uuid) for uuid in uuids])
        ingest_changed(spark, str(tmp_path), database)
    assert collect_column(open_raw_table(spark, database).current(), "uuid") == [
        "a",
        "b",
    ]


def test_streaming_finished_logs_runs_without_shared_warehouse(spark, tmp_path):
    database = scratch.create_scratch_database(spark)
    log_path = tmp_path / "projects" / "shop" / "s1.jsonl"
    write_lines(log_path, make_record("user", "a"))
    stream_finished_logs(spark, str(tmp_path), database, schedule=Schedule(once=True))
    assert collect_column(open_raw_table(spark, database).current(), "uuid") == ["a"]


def test_ingest_with_metadata_runs_without_shared_warehouse(spark, tmp_path):
    database = scratch.create_scratch_database(spark)
    log_path = tmp_path / "projects" / "shop" / "s1.jsonl"
    write_lines(log_path, make_record("user", "a"))
    ingest_once(spark, str(tmp_path), database, metadata='{"team": "shop"}')
    assert collect_column(open_raw_table(spark, database).current(), "team") == ["shop"]
