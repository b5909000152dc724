"""Entry points that run each analysis on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionmill.plans.insights import (
    attribution,
    delegation,
    estimates,
    tools,
    usage,
    waste,
)
from sessionmill.plans.records.queries import run_analysis, with_insert_no


def usage_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session and token counts per user and team, with subtotals."""
    return run_analysis(usage.usage_by_team, spark, data_dir)


def subagent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of output tokens produced by subagents, per project."""
    return run_analysis(usage.subagent_share, spark, data_dir)


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly user counts per client version."""
    return run_analysis(usage.version_adoption, spark, data_dir)


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of open sessions and the peak concurrency per day."""
    return run_analysis(usage.concurrent_sessions, spark, data_dir)


def tool_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answered and failed call counts and result latency per tool."""
    return run_analysis(tools.tool_outcomes, spark, data_dir)


def tool_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transition counts between consecutive tool calls."""
    return run_analysis(tools.tool_transitions, spark, data_dir)


def co_edited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of files that are frequently edited in the same session."""
    return run_analysis(tools.co_edited_files, spark, data_dir)


def retry_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs in which the agent retried a failing call, with their token cost."""
    return with_insert_no(run_analysis(waste.retry_loops, spark, data_dir))


def cache_misses_after_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cache misses and recreated cache tokens, bucketed by idle time before the turn."""
    return run_analysis(waste.cache_misses_after_idle, spark, data_dir)


def subagent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subagent log with its cost, its parent call and whether that call failed."""
    return run_analysis(delegation.subagent_runs, spark, data_dir)


def prompt_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages, tool calls and tokens attributed to each prompt."""
    return with_insert_no(run_analysis(attribution.prompt_costs, spark, data_dir))


def pr_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions, messages and tokens attributed to each pull request."""
    return run_analysis(attribution.pr_effort, spark, data_dir)


def history_to_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each prompt history entry to the session in which it was typed."""
    return with_insert_no(
        run_analysis(attribution.history_to_sessions, spark, data_dir)
    )


def approx_active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active sessions, and monthly active users."""
    return run_analysis(estimates.active_sessions, spark, data_dir)


def approx_turn_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail turn durations per project."""
    return run_analysis(estimates.turn_percentiles, spark, data_dir)


def approx_frequent_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which shell commands make up at least 0.5% of all calls."""
    return run_analysis(estimates.frequent_commands, spark, data_dir)
