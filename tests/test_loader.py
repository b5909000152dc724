"""Test ingestion from files on disk, using synthetic valid and malformed records."""

from __future__ import annotations

import logging
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from sessionmill.plans.ingest import fleet, loader
from sessionmill.plans.ingest.raw_table import open_raw_table
from sessionmill.plans.records.typed import typed_records
from sessionmill.sources import log_files
from sessionmill.sources.stores import split_location
from sessionmill.sources.tables import KeyedTable
from sessionmill.streaming import ingest as streams
from sessionmill.streaming.runner import Schedule
from tests.support import (
    as_line,
    make_df,
    make_record,
    collect_rows,
    collect_column,
    write_lines,
)


@pytest.fixture
def root(tmp_path: Path) -> Path:
    return tmp_path / "machine [1]" / ".agent"


def stored(spark, database: str, column: str = "uuid") -> list:
    return collect_column(
        typed_records(open_raw_table(spark, database).history()), column, "uuid"
    )


def test_ingest_loads_only_the_three_log_families(spark, root, database, caplog):
    log_paths = [
        "history.jsonl",
        "projects/50%25=x/a/subagents/b.jsonl",
        "projects/a b+c/é.jsonl",
    ]
    ignored_paths = [
        "projects/x.jsonl",
        "projects/p/x.JSONL",
        "projects/p/d.jsonl/x",
        "old/history.jsonl",
    ]
    for name in log_paths + ignored_paths:
        write_lines(
            root / name, as_line(make_record("user", name)) + "\r", "", "42", '{"torn'
        )
    metadata = """{"team": "builders' guild"}"""
    with caplog.at_level(logging.INFO, "sessionmill"):
        report = loader.ingest_once(spark, str(root), database, metadata=metadata)
    assert (report.families, report.lines_loaded, report.bad_lines) == (
        ["session", "subagent", "history"],
        3,
        6,
    )
    assert stored(spark, database, "path") == [str(root / name) for name in log_paths]
    assert stored(spark, database, "metadata") == [metadata] * 3
    assert "pass complete" in caplog.text and "elapsed_sec" in caplog.text


def test_ingest_keeps_last_loaded_duplicate_and_is_idempotent(spark, root, database):
    write_lines(
        root / "projects/p/a.jsonl",
        make_record("lost", "u1"),
        make_record("lost", "u2"),
    )
    write_lines(
        root / "projects/p/b.jsonl", make_record("lost", "u1"), make_record("won", "u1")
    )
    write_lines(root / "history.jsonl", make_record("won", "u2"))
    for _ in range(2):
        assert loader.ingest_once(spark, str(root), database).families == [
            "session",
            "history",
        ]
        assert stored(spark, database, "type") == ["won", "won"]
    assert collect_rows(spark.sql(f"SELECT count(*) FROM {database}.raw")) == [(2,)]


def test_ingest_loads_nothing_from_missing_empty_or_malformed_logs(
    spark, root, database
):
    assert loader.ingest_once(spark, str(root), database).families == []
    write_lines(root / "history.jsonl", end="")
    write_lines(root / "projects/p/a.jsonl", "junk")
    report = loader.ingest_once(spark, str(root), database)
    assert (report.lines_loaded, report.bad_lines, stored(spark, database)) == (
        0,
        1,
        [],
    )


def test_extreme_timestamps_and_large_records_are_stored_intact(spark, root, database):
    timestamps = [
        "0001-01-01T00:00:00.000Z",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59-05:00",
        0,
    ]
    entries = [make_record("user", f"u{n}", ts) for n, ts in enumerate(timestamps)]
    large_record = make_record("user", "v", message={"content": "x" * 21_000_000})
    write_lines(root / "projects/p/a.jsonl", *entries, large_record)
    loader.ingest_once(spark, str(root), database)
    records_df = typed_records(open_raw_table(spark, database).history(), ["text"])
    assert collect_rows(records_df.selectExpr("count(day)", "sum(length(text))")) == [
        (5, 21_000_000)
    ]


@pytest.mark.parametrize("metadata", ["", "{user: x}", '{"a":NaN}', "{} {}"])
@pytest.mark.parametrize(
    "job", [loader.ingest_once, fleet.ingest_changed, streams.watch_logs]
)
def test_invalid_metadata_is_rejected_before_any_write(
    spark, root, database, job, metadata
):
    with pytest.raises(ValueError, match="metadata"):
        job(spark, str(root), database, metadata=metadata)
    assert not spark.catalog.databaseExists(database)


def test_strict_mode_stops_at_first_family_over_bad_line_threshold(
    spark, root, database
):
    valid_entries = [make_record("user", f"u{n}") for n in range(9)]
    write_lines(root / "projects/p/a.jsonl", *valid_entries, "one bad line in ten")
    write_lines(
        root / "projects/p/a/subagents/b.jsonl",
        make_record("user", "sub"),
        "one in two",
    )
    write_lines(root / "history.jsonl", make_record("user", "history"))
    with pytest.raises(loader.IngestError) as exc_info:
        loader.ingest_once(spark, str(root), database, strict=True)
    report = exc_info.value.report
    assert (report.families, report.failed_family) == (["session"], "subagent")
    assert stored(spark, database) == [entry["uuid"] for entry in valid_entries]


def test_manual_upload_omits_metadata_and_subagent_logs(spark, root, database):
    for name in (
        "history.jsonl",
        "projects/p/a.jsonl",
        "projects/p/a/subagents/b.jsonl",
    ):
        write_lines(root / name, make_record("user", name))
    loader.manual_upload(spark, str(root), database)
    assert stored(spark, database) == ["history.jsonl", "projects/p/a.jsonl"]
    assert stored(spark, database, "metadata") == [None, None]


def test_only_new_and_changed_files_are_read(spark, root, database):
    growing_file = root / "projects/p/a.jsonl"
    restored_file = root / "projects/a b+50%25/old.jsonl"
    first_record = make_record("user", "u1")
    second_line = as_line(make_record("user", "u2"))
    write_lines(growing_file, first_record, second_line[:20], end="")
    write_lines(root / "history.jsonl", make_record("user", "u3"))
    assert fleet.ingest_changed(spark, str(root), database).lines_loaded == 2
    assert fleet.ingest_changed(spark, str(root), database).lines_loaded == 0

    write_lines(growing_file, first_record, second_line)
    write_lines(restored_file, make_record("user", "u4"))
    os.utime(restored_file, (1000, 1000))
    assert fleet.ingest_changed(spark, str(root), database).lines_loaded == 3
    assert stored(spark, database) == ["u1", "u2", "u3", "u4"]


def test_failed_load_does_not_advance_file_state(spark, root, database, monkeypatch):
    write_lines(root / "history.jsonl", make_record("user", "u1"))
    original_upsert = KeyedTable.upsert

    def fail_raw_upsert(table, df):
        if table.name == "raw":
            raise OSError("disk full")
        original_upsert(table, df)

    with monkeypatch.context() as patch, pytest.raises(loader.IngestError):
        patch.setattr(KeyedTable, "upsert", fail_raw_upsert)
        streams.watch_logs(spark, str(root), database, schedule=Schedule(once=True))
    streams.watch_logs(spark, str(root), database, schedule=Schedule(once=True))
    assert stored(spark, database) == ["u1"]


def test_watcher_retries_failed_ingest_and_loads_appended_lines(
    spark, root, database, monkeypatch
):
    log_path = root / "projects/p/a.jsonl"
    write_lines(log_path, make_record("user", "u1"))
    schedule = Schedule(timedelta(milliseconds=200))
    attempt_times = []

    def flaky_ingest(*args):
        attempt_times.append(time.monotonic())
        if len(attempt_times) == 1:
            raise OSError("store unreachable")
        if not schedule.stop.is_set():
            fleet.ingest_changed(*args)
            write_lines(log_path, make_record("user", "u1"), make_record("user", "u2"))
        if len(attempt_times) == 3:
            schedule.stop.set()

    monkeypatch.setattr(streams, "ingest_changed", flaky_ingest)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.watch_logs, spark, str(root), database, schedule=schedule
        )
        try:
            future.result(timeout=180)
        finally:
            schedule.stop.set()
    assert attempt_times[1] - attempt_times[0] >= 0.2
    assert stored(spark, database) == ["u1", "u2"]


def test_finished_files_are_loaded_once_across_restarts_regardless_of_age(
    spark, root, database
):
    for n, name in enumerate(
        ["projects/p/a.jsonl", "history.jsonl", "projects/p/old.jsonl"]
    ):
        write_lines(root / name, make_record("user", f"u{n}"))
        if "old" in name:
            os.utime(root / name, (1000, 1000))
        streams.stream_finished_logs(
            spark, str(root), database, schedule=Schedule(once=True)
        )
    assert collect_column(open_raw_table(spark, database).history(), "uuid") == [
        "u0",
        "u1",
        "u2",
    ]


def follow_once(spark, log_root: str, database: str) -> None:
    streams.stream_finished_logs(
        spark, log_root, database, schedule=Schedule(once=True)
    )


@pytest.mark.parametrize(
    "job", [loader.ingest_once, loader.manual_upload, fleet.ingest_changed, follow_once]
)
def test_loads_file_names_unsupported_by_spark_reader(spark, root, database, job):
    sessions = ["C:-work/a", "_p/.c", "p/10:00", "p/_b", "p/a\\{b}?", "p/line\nbreak"]
    subagents = ["p/.s/subagents/_f"]
    for name in sessions + subagents:
        write_lines(root / f"projects/{name}.jsonl", make_record("user", name))
    write_lines(root / "projects/p/notes 10:00.txt", make_record("user", "no log"))
    write_lines(
        root / "projects/p/history.jsonl/a.jsonl", make_record("user", "no log")
    )
    job(spark, f"file:{root.parents[1]}/*/.agent/", database)
    expected = sessions if job is loader.manual_upload else sessions + subagents
    assert stored(spark, database) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [1, 3, 7, 1000])
def test_each_line_is_read_once_for_any_block_size(spark, root, block_bytes):
    lines = ["é", "", "abcdef\r", "x" * 30, "", "", "🙂🙂", "last"]
    write_lines(root / "history.jsonl", "\ufeff" + lines[0], *lines[1:], end="")
    files_df = log_files.list_logs(log_files.create_single_root_df(spark, str(root)))
    lines_df = log_files.read_lines(files_df, block_bytes).select(
        "block_start", "line_no", "line"
    )
    assert [row.line for row in sorted(lines_df.collect())] == lines


def test_split_location_returns_store_and_path():
    assert split_location("s3a://logs/a:b/", "file:/home") == ("s3a://logs", "/a:b")
    assert split_location("file:///a", "hdfs://nn/user") == ("file://", "/a")
    assert split_location("/a", "hdfs://nn/user") == ("hdfs://nn", "/a")
    assert split_location("c:-work", "file:/home") == ("file://", "/home/c:-work")


def test_fleet_ingest_keeps_per_root_metadata_and_isolates_failed_roots(
    spark, tmp_path, database
):
    def make_roots_df(**metadata_by_root: str):
        rows = [
            (str(tmp_path / name), metadata)
            for name, metadata in metadata_by_root.items()
        ]
        return make_df(
            spark, [*rows, ("nowhere://x/y", None)], "log_root string, metadata string"
        )

    for name in ("ann", "bob", "cat"):
        write_lines(tmp_path / name / "history.jsonl", make_record("user", name))
    roots_df = make_roots_df(
        ann='{"user": "ann"}', bob='{"user": "bob"}', cat="{broken"
    )
    report = fleet.ingest_fleet(open_raw_table(spark, database), roots_df)
    assert report.failed_roots.keys() == {str(tmp_path / "cat"), "nowhere://x/y"}
    assert stored(spark, database, "user_name") == ["ann", "bob"]

    write_lines(
        tmp_path / "ann/history.jsonl",
        make_record("user", "ann"),
        make_record("user", "ann 2"),
    )
    roots_df = make_roots_df(
        ann='{"user": "ann"}', bob='{"user": "robert"}', cat='{"user": "cat"}'
    )
    streams.watch_fleet(
        open_raw_table(spark, database), lambda: roots_df, Schedule(once=True)
    )
    assert stored(spark, database, "user_name") == ["ann", "ann", "robert", "cat"]


def test_file_deleted_after_listing_fails_only_its_root(
    spark, tmp_path, database, monkeypatch
):
    for name in ("ann", "bob"):
        write_lines(tmp_path / name / "history.jsonl", make_record("user", name))
    rows = [(str(tmp_path / name), None) for name in ("ann", "bob")]
    roots_df = make_df(spark, rows, "log_root string, metadata string")
    raw_table = open_raw_table(spark, database)
    original_read_lines = log_files.read_lines

    def read_with_missing_file(files_df):
        return original_read_lines(
            files_df.replace(str(tmp_path / "bob/history.jsonl"), "/gone", "path")
        )

    with monkeypatch.context() as patch:
        patch.setattr(log_files, "read_lines", read_with_missing_file)
        assert list(fleet.ingest_fleet(raw_table, roots_df).failed_roots) == [
            str(tmp_path / "bob")
        ]
    assert fleet.ingest_fleet(raw_table, roots_df).lines_loaded == 1
    assert stored(spark, database) == ["ann", "bob"]


def test_growing_file_stores_records_once_and_supersedes_duplicates_from_other_files(
    spark, root, database
):
    entries = [make_record("own", f"u{n:03d}") for n in range(103)]
    for size in (100, 101, 102):
        write_lines(root / "projects/p/a.jsonl", *entries[:size])
        if size == 101:
            write_lines(root / "projects/p/b.jsonl", make_record("other", "u000"))
        fleet.ingest_changed(spark, str(root), database)
        assert stored(spark, database, "type")[0] == ("other" if size == 101 else "own")
    assert open_raw_table(spark, database).history().count() == 102 + 2


def test_second_watcher_is_rejected_and_external_stop_raises(
    spark, root, database, monkeypatch
):
    monkeypatch.setattr(streams, "ingest_changed", lambda *_: None)
    schedule = Schedule()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.watch_logs, spark, str(root), database, schedule=schedule
        )
        try:
            while not spark.streams.active and not future.done():
                time.sleep(0.1)
            with pytest.raises(Exception, match="already active"):
                streams.watch_logs(spark, "/another/root", database, schedule=schedule)
            (active_query,) = spark.streams.active
            active_query.stop()
            with pytest.raises(RuntimeError, match="stopped from outside"):
                future.result(timeout=60)
        finally:
            schedule.stop.set()
