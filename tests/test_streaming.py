"""Streaming results must match batch results regardless of input order, batching or failures.

All test records are synthetic.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from random import Random
from threading import current_thread, main_thread

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sessionmill.plain_sql import build_statement
from sessionmill.plans.ingest.raw_table import open_raw_table
from sessionmill.sources import tables
from sessionmill.sources.datasets import read_dataset, stream_dataset
from sessionmill.sources.tables import KeyedTable
from sessionmill.streaming import ingest, labelling, reports
from sessionmill.streaming.changes import ChangeFeed
from sessionmill.streaming.runner import Schedule
from tests.support import (
    assert_same_rows,
    make_raw_df,
    make_record,
    collect_rows,
    run_sql,
)

RUN_ONCE = Schedule(once=True)
STREAMING_REPORTS = {
    reports.DailyActivity: "stream_daily_activity",
    reports.HourlyTokens: "stream_hourly_tokens",
    reports.SessionTotals: "stream_session_totals",
    reports.WorkPeriods: "stream_work_periods",
    reports.UnansweredCalls: "stream_unanswered_calls",
}


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path: Path, monkeypatch):
    """Deliver a dataset in three randomly ordered parts, restarting the stream for each.

    The second part's micro-batch fails once, just after writing to the table `fail_after_table`.
    The third part's file has an old modification time to simulate a restored file.
    """

    def deliver(dataset_name: str, run_stream: Callable, fail_after_table: str):
        arrow_table = pq.read_table(f"{awkward_dir}/{dataset_name}.parquet")
        shuffled_indices = Random(4).sample(range(len(arrow_table)), len(arrow_table))
        (tmp_path / f"{dataset_name}.parquet").mkdir()
        original_upsert = KeyedTable.upsert

        def upsert_then_fail(table, updates_df):
            original_upsert(table, updates_df)
            if table.name == fail_after_table and current_thread() is not main_thread():
                raise OSError("connection lost")

        for part in range(3):
            part_path = tmp_path / f"{dataset_name}.parquet/{part}.parquet"
            pq.write_table(arrow_table.take(shuffled_indices[part::3]), part_path)
            if part == 2:
                os.utime(part_path, (1000, 1000))
            stream_df = stream_dataset(spark, str(tmp_path), dataset_name)
            if part == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(KeyedTable, "upsert", upsert_then_fail)
                    with pytest.raises(
                        StreamingQueryException, match="connection lost"
                    ):
                        run_stream(stream_df)
            result = run_stream(stream_df)
        return result

    return deliver


@pytest.mark.parametrize(
    ("kinds", "batches_per_compaction"),
    [(STREAMING_REPORTS, 1000), ([reports.DailyActivity], 1)],
)
def test_streaming_reports_match_batch(
    spark, awkward_dir, database, deliver, kinds, batches_per_compaction
):
    def run_stream(raw_df):
        feed = ChangeFeed(spark, database, kinds)
        # Compacting before every micro-batch must not affect the retried batch.
        feed.batches_per_compaction = batches_per_compaction
        feed.follow(raw_df.withColumnRenamed("insert_no", "arrival"), RUN_ONCE)
        return feed.reports

    live_reports = deliver(
        "raw_records", run_stream, ChangeFeed(spark, database, kinds).records.name
    )
    assert set(map(type, live_reports)) == set(kinds)
    for report in live_reports:
        expected = run_sql(
            awkward_dir, build_statement(STREAMING_REPORTS[type(report)])
        )[1]
        assert_same_rows(collect_rows(report.rows()), expected)


def test_report_cannot_be_reassigned_to_another_feed(spark, database):
    ChangeFeed(spark, database, [reports.HourlyTokens])
    with pytest.raises(ValueError, match="kept by live_hourly_tokens"):
        ChangeFeed(spark, database, [reports.HourlyTokens, reports.WorkPeriods])


def test_streaming_scan_ingestion_matches_batch(spark, awkward_dir, database, deliver):
    raw_table = open_raw_table(spark, database)
    scans_df = read_dataset(spark, awkward_dir, "log_scans")
    deliver(
        "log_lines",
        lambda lines_df: ingest.stream_scans(
            raw_table, lines_df, lambda: scans_df, RUN_ONCE
        ),
        "raw",
    )
    stored_df = raw_table.current().select(
        "session_id", "ts_text", "uuid", "path", "arrival.scan_id"
    )
    expected = run_sql(awkward_dir, build_statement("ingest_continuous"))[1]
    assert_same_rows(collect_rows(stored_df), [row[:5] for row in expected])


def test_streaming_label_upserts_match_batch(spark, awkward_dir, database, deliver):
    def run_stream(label_log_df):
        return labelling.stream_label_log(spark, label_log_df, database, RUN_ONCE)

    result_df = deliver("label_log", run_stream, "classification")
    assert_same_rows(
        collect_rows(result_df),
        run_sql(awkward_dir, build_statement("stream_label_upserts"))[1],
    )


def test_streaming_reply_progress_matches_batch(spark, awkward_dir, database, deliver):
    def run_stream(replies_df):
        prompts_df = read_dataset(spark, awkward_dir, "prompt_files")
        return labelling.stream_replies(
            spark, replies_df, prompts_df, database, RUN_ONCE
        )

    result_df = deliver("model_replies", run_stream, "batch_progress")
    assert_same_rows(
        collect_rows(result_df),
        run_sql(awkward_dir, build_statement("stream_batch_progress"))[1],
    )


def timestamp_at(time_of_day: str) -> str:
    return f"2024-01-08T{time_of_day}Z"


@pytest.mark.parametrize("broadcast_limit", [tables.MAX_BROADCAST_KEYS, 0])
def test_late_record_merges_two_work_periods(
    spark, database, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", broadcast_limit)
    feed = ChangeFeed(spark, database, [reports.WorkPeriods])
    (report,) = feed.reports
    initial_records = make_record("user", "a", timestamp_at("10:00:00")), make_record(
        "user", "b", timestamp_at("11:00:00")
    )
    feed.absorb(make_raw_df(spark, *initial_records), 0)
    assert report.rows().count() == 2
    feed.absorb(
        make_raw_df(spark, make_record("progress", "c", timestamp_at("10:30:00"))), 1
    )
    assert collect_rows(report.rows()) == [
        ("s1", datetime(2024, 1, 8, 10), datetime(2024, 1, 8, 11), 3)
    ]


def test_tool_result_matches_call_across_midnight(spark, database):
    tool_call = {"content": [{"type": "tool_use", "id": "c1", "name": "Bash"}] * 2}
    tool_result = {"content": [{"type": "tool_result", "tool_use_id": "c1"}]}
    feed = ChangeFeed(spark, database, [reports.UnansweredCalls])
    (report,) = feed.reports
    feed.absorb(
        make_raw_df(
            spark,
            make_record("assistant", "a", "2024-01-07T23:55:00Z", message=tool_call),
        ),
        0,
    )
    assert report.rows().count() == 2
    feed.absorb(
        make_raw_df(
            spark,
            make_record("user", "b", timestamp_at("00:05:00"), message=tool_result),
        ),
        1,
    )
    assert report.rows().isEmpty()
