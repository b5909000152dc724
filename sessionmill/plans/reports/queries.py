"""Entry points that run the standard reports on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.plans.ingest.queries import create_populated_raw_table
from sessionmill.plans.records.queries import load_raw, run_analysis
from sessionmill.plans.reports import incremental, publishing, standard
from sessionmill.sources.datasets import read_datasets
from sessionmill.sources.scratch import new_scratch_path


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for the entire log."""
    return run_analysis(standard.overview, spark, data_dir)


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message, session and output token counts per day."""
    return run_analysis(standard.daily_activity, spark, data_dir)


def project_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message, session and output token counts per project."""
    return run_analysis(standard.project_activity, spark, data_dir)


def model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message, token and session counts per model."""
    return run_analysis(standard.model_usage, spark, data_dir)


def tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call and session counts per tool."""
    return run_analysis(standard.tool_usage, spark, data_dir)


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts per hour of the day."""
    return run_analysis(standard.hourly_activity, spark, data_dir)


def tokens_per_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average and maximum token usage per response for each model."""
    return run_analysis(standard.tokens_per_turn, spark, data_dir)


def longest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sessions by duration."""
    return run_analysis(standard.longest_sessions, spark, data_dir)


def top_sessions_by_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sessions by output tokens."""
    return run_analysis(standard.top_sessions_by_tokens, spark, data_dir)


def first_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 latest questions that started a thread."""
    return run_analysis(standard.first_questions, spark, data_dir)


def slowest_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 slowest turns."""
    return run_analysis(standard.slowest_turns, spark, data_dir)


def turn_duration_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average and maximum turn duration per project."""
    return run_analysis(standard.turn_duration_by_project, spark, data_dir)


def weekly_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token totals per week."""
    return run_analysis(standard.weekly_tokens, spark, data_dir)


def pr_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pull request links, newest first."""
    return run_analysis(standard.pr_links, spark, data_dir)


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every session summary with its project."""
    return run_analysis(standard.session_summaries, spark, data_dir)


def git_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 branches by user message count."""
    return run_analysis(standard.git_branches, spark, data_dir)


def client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-seen and last-seen timestamps of each client version."""
    return run_analysis(standard.client_versions, spark, data_dir)


def cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily percentage of cached tokens that were read rather than created."""
    return run_analysis(standard.cache_hit_ratio, spark, data_dir)


def shell_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent shell commands."""
    return run_analysis(standard.shell_commands, spark, data_dir)


def files_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent (file, tool) pairs."""
    return run_analysis(standard.files_touched, spark, data_dir)


def search_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent search patterns."""
    return run_analysis(standard.search_patterns, spark, data_dir)


def subagent_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent subagent tasks."""
    return run_analysis(standard.subagent_usage, spark, data_dir)


def prompt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest prompt history entries."""
    return run_analysis(standard.prompt_history, spark, data_dir)


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all reports to scratch space and return their row counts."""
    return publishing.refresh_reports(
        load_raw(spark, data_dir), new_scratch_path(spark)
    )


def refresh_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw table and its daily report, then update both incrementally from the scans."""
    raw_table = create_populated_raw_table(spark, data_dir)
    report = incremental.open_daily_report(raw_table)
    scan_datasets = read_datasets(spark, data_dir, "log_scans", "log_lines")
    revision = incremental.refresh_daily_report(report, raw_table, *scan_datasets)
    return (
        report.current()
        .withColumn("touched", F.col("revision") == revision)
        .drop("revision")
    )
