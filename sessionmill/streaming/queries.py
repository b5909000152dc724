"""Streaming queries over a data folder. Each loads all available data into a scratch database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionmill.plans.ingest.queries import create_empty_raw_table
from sessionmill.sources.datasets import read_dataset, stream_dataset
from sessionmill.sources.scratch import create_scratch_database
from sessionmill.streaming import ingest, labelling, reports
from sessionmill.streaming.changes import ChangeFeed, LiveReport
from sessionmill.streaming.runner import Schedule

_ONCE = Schedule(once=True)


def _run_live_report_once(
    report_cls: type[LiveReport], spark: SparkSession, data_dir: str
) -> DataFrame:
    feed = ChangeFeed(spark, create_scratch_database(spark), [report_cls])
    raw = stream_dataset(spark, data_dir, "raw_records").withColumnRenamed(
        "insert_no", "arrival"
    )
    feed.follow(raw, _ONCE)
    return feed.reports[0].rows()


def ingest_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scanned lines into a new raw table and return its records."""
    table = create_empty_raw_table(spark)
    lines = stream_dataset(spark, data_dir, "log_lines")
    ingest.stream_scans(
        table, lines, lambda: read_dataset(spark, data_dir, "log_scans"), _ONCE
    )
    lineage_columns = ["session_id", "ts_text", "uuid", "path", "arrival.scan_id"]
    return table.current().select(
        *lineage_columns, "type", "user_name", "team", "output_tokens"
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily activity report from the raw record stream."""
    return _run_live_report_once(reports.DailyActivity, spark, data_dir)


def stream_hourly_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token usage per clock hour and model from the raw record stream."""
    return _run_live_report_once(reports.HourlyTokens, spark, data_dir)


def stream_session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's time span, counts, tokens and branch from the raw record stream."""
    return _run_live_report_once(reports.SessionTotals, spark, data_dir)


def stream_work_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's work periods from the raw record stream."""
    return _run_live_report_once(reports.WorkPeriods, spark, data_dir)


def stream_unanswered_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tool calls with no result within ten minutes in the raw record stream."""
    return _run_live_report_once(reports.UnansweredCalls, spark, data_dir)


def stream_label_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return each session's latest label from the label log stream."""
    label_log = stream_dataset(spark, data_dir, "label_log")
    return labelling.stream_label_log(
        spark, label_log, create_scratch_database(spark), _ONCE
    )


def stream_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prompt's labelling progress from the reply stream."""
    replies = stream_dataset(spark, data_dir, "model_replies")
    prompts = read_dataset(spark, data_dir, "prompt_files")
    return labelling.stream_replies(
        spark, replies, prompts, create_scratch_database(spark), _ONCE
    )
