"""Standard reports, each computed from the typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.numbers import percentage
from sessionmill.functions.times import seconds_between, week_start
from sessionmill.operators.ranking import sort_descending
from sessionmill.plans.records.kinds import (
    TOKEN_COLUMNS,
    extract_tool_calls,
    is_assistant,
    is_message,
    is_model_response,
    is_turn_timing,
    is_user,
    message_counts,
    session_count,
    sum_columns,
    time_span,
)
from sessionmill.plans.records.typed import requires_fields

# Maximum preview lengths for questions, subagent tasks and prompt history entries.
QUESTION_PREVIEW_CHARS = 150
TASK_PREVIEW_CHARS = 100
HISTORY_PREVIEW_CHARS = 200


@requires_fields("type", "project")
def overview(records: DataFrame) -> DataFrame:
    """Return one row of totals. The empty session id and each non-project path count once."""
    return records.agg(
        F.count("*").alias("total_rows"),
        F.count_if(is_user()).alias("user_messages"),
        F.count_if(is_assistant()).alias("assistant_messages"),
        F.count_if(F.col("type") == "progress").alias("progress_updates"),
        session_count(),
        F.count_distinct("project").alias("projects"),
    )


def aggregate_activity(records: DataFrame, group_col: str) -> DataFrame:
    """Aggregate message, session and output token counts by `group_col`, without sorting."""
    grouped = records.filter(is_message()).groupBy(group_col)
    return grouped.agg(
        *message_counts(), session_count(), *sum_columns("output_tokens")
    )


@requires_fields("type", "output_tokens")
def daily_activity(records: DataFrame) -> DataFrame:
    """Return message, session and output token counts per day, with the null day last."""
    return aggregate_activity(records, "day").orderBy(F.asc_nulls_last("day"))


@requires_fields("type", "project", "output_tokens")
def project_activity(records: DataFrame) -> DataFrame:
    """Return message, session and output token counts per project, most user messages first."""
    return sort_descending(aggregate_activity(records, "project"), "user_msgs")


@requires_fields("type", "model", *TOKEN_COLUMNS)
def model_usage(records: DataFrame) -> DataFrame:
    """Return message, token and session counts per non-synthetic model, most used first."""
    by_model = records.filter(is_model_response()).groupBy("model")
    usage = by_model.agg(
        F.count("*").alias("messages"), *sum_columns(*TOKEN_COLUMNS), session_count()
    )
    return sort_descending(usage, "messages")


@requires_fields("type", "tools")
def tool_usage(records: DataFrame) -> DataFrame:
    """Return call and session counts per tool, most called first."""
    calls = records.filter(is_assistant()).withColumn("tool_name", F.explode("tools"))
    usage = calls.groupBy("tool_name").agg(F.count("*").alias("calls"), session_count())
    return sort_descending(usage, "calls")


@requires_fields("type")
def hourly_activity(records: DataFrame) -> DataFrame:
    """Return message counts per hour of the day, across all days."""
    by_hour = records.filter(is_message()).groupBy(F.hour("ts").alias("hour"))
    return by_hour.agg(*message_counts()).orderBy(F.asc_nulls_last("hour"))


@requires_fields("type", "model", "input_tokens", "output_tokens", "cache_read")
def tokens_per_turn(records: DataFrame) -> DataFrame:
    """Return the average and maximum token usage per response for each non-synthetic model.

    Missing usage counts as 0.
    """
    return (
        records.filter(is_model_response())
        .groupBy("model")
        .agg(
            F.count("*").alias("turns"),
            F.avg("output_tokens").alias("avg_output"),
            F.avg("input_tokens").alias("avg_input"),
            F.max("output_tokens").alias("max_output"),
            F.avg("cache_read").alias("avg_cache_read"),
        )
    )


@requires_fields("type", "project", "output_tokens")
def longest_sessions(records: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top sessions by duration from first to last message, including idle time."""
    duration = seconds_between(F.min("ts"), F.max("ts")).alias("duration_sec")
    by_session = records.filter(is_message()).groupBy("session_id", "project")
    stats = by_session.agg(
        *time_span(), duration, *message_counts(), *sum_columns("output_tokens")
    )
    return sort_descending(stats, "duration_sec", limit)


@requires_fields("type", "project", "output_tokens")
def top_sessions_by_tokens(records: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top sessions by output tokens."""
    by_session = records.filter(is_message()).groupBy("session_id", "project")
    totals = by_session.agg(*message_counts(), *sum_columns("output_tokens"))
    return sort_descending(totals, "output_tokens", limit)


@requires_fields("type", "project", "opening")
def first_questions(records: DataFrame, limit: int = 30) -> DataFrame:
    """Return the latest user messages that started a thread. A session can have several."""
    thread_starts = records.filter(is_user() & (F.col("opening") != ""))
    question = F.substring("opening", 1, QUESTION_PREVIEW_CHARS).alias("question")
    return sort_descending(
        thread_starts.select("session_id", "project", "ts", question), "ts", limit
    )


@requires_fields("type", "subtype", "project", "duration_ms")
def slowest_turns(records: DataFrame, limit: int = 20) -> DataFrame:
    """Return the slowest agent turns."""
    duration = (F.col("duration_ms") / 1000).alias("duration_sec")
    turns = records.filter(is_turn_timing()).select(
        "project", "session_id", "ts", duration
    )
    return sort_descending(turns, "duration_sec", limit)


@requires_fields("type", "subtype", "project", "duration_ms")
def turn_duration_by_project(records: DataFrame) -> DataFrame:
    """Return the average and maximum turn duration per project, slowest first.

    A missing duration counts as 0.
    """
    by_project = records.filter(is_turn_timing()).groupBy("project")
    durations = by_project.agg(
        (F.avg("duration_ms") / 1000).alias("avg_sec"),
        (F.max("duration_ms") / 1000).alias("max_sec"),
        F.count("*").alias("turns"),
    )
    return sort_descending(durations, "avg_sec")


@requires_fields("type", *TOKEN_COLUMNS)
def weekly_tokens(records: DataFrame) -> DataFrame:
    """Return weekly token totals for all assistant records. Weeks start on Monday."""
    by_week = records.filter(is_assistant()).groupBy(week_start("ts").alias("week"))
    return by_week.agg(*sum_columns(*TOKEN_COLUMNS)).orderBy(F.asc_nulls_last("week"))


@requires_fields("type", "pr_repo", "pr_number", "pr_url")
def pr_links(records: DataFrame) -> DataFrame:
    """Return all pull request links recorded in sessions, newest first."""
    links = records.filter(F.col("type") == "pr-link").select(
        "pr_repo", "pr_number", "pr_url", "ts"
    )
    return sort_descending(links.toDF("repo", "pr", "url", "ts"), "ts")


@requires_fields("type", "project", "summary")
def session_summaries(records: DataFrame) -> DataFrame:
    """Return every session summary with its project, ordered by file path."""
    summaries = records.filter((F.col("type") == "summary") & (F.col("summary") != ""))
    return summaries.orderBy("path", "summary").select("summary", "project")


@requires_fields("type", "project", "git_branch")
def git_branches(records: DataFrame, limit: int = 30) -> DataFrame:
    """Return the top (branch, project) pairs by user message count."""
    branches = (
        records.filter(is_message() & (F.col("git_branch") != ""))
        .groupBy(F.col("git_branch").alias("branch"), "project")
        .agg(F.count_if(is_user()).alias("user_msgs"), session_count())
    )
    return sort_descending(branches, "user_msgs", limit)


@requires_fields("type", "version")
def client_versions(records: DataFrame) -> DataFrame:
    """Return the first and last user message timestamps per client version, oldest first."""
    return (
        records.filter(is_user() & (F.col("version") != ""))
        .groupBy("version")
        .agg(*time_span("first_seen", "last_seen"), session_count())
        .orderBy(F.asc_nulls_last("first_seen"), "version")
    )


@requires_fields("type", "cache_read", "cache_creation")
def cache_hit_ratio(records: DataFrame) -> DataFrame:
    """Return the daily percentage of cached tokens that were read rather than created."""
    cache_read = F.col("cache_read")
    cache_created = F.col("cache_created")
    return (
        records.filter(is_assistant())
        .groupBy("day")
        .agg(*sum_columns("cache_read"), F.sum("cache_creation").alias("cache_created"))
        .withColumn("cache_hit_pct", percentage(cache_read, cache_read + cache_created))
        .orderBy(F.asc_nulls_last("day"))
    )


def _most_frequent(calls: DataFrame, limit: int) -> DataFrame:
    counts = calls.groupBy(*calls.columns).agg(F.count("*").alias("times"))
    return sort_descending(counts, "times", limit)


@requires_fields(
    "type",
    "tool_calls",
    shell_calls=lambda: extract_tool_calls("Bash", command=None, description=None),
)
def shell_commands(records: DataFrame, limit: int = 30) -> DataFrame:
    """Return the agent's most frequent shell commands with their descriptions."""
    calls = records.select(F.inline("shell_calls")).select("command", "description")
    return _most_frequent(calls.toDF("cmd", "descr"), limit)


@requires_fields(
    "type",
    "tool_calls",
    file_calls=lambda: extract_tool_calls("Read", "Edit", "Write", file_path=None),
)
def files_touched(records: DataFrame, limit: int = 30) -> DataFrame:
    """Return the most frequent (file, tool) pairs among Read, Edit and Write calls."""
    calls = records.select(F.inline("file_calls"))
    return _most_frequent(calls.select(F.col("file_path").alias("file"), "tool"), limit)


@requires_fields(
    "type", "tool_calls", searches=lambda: extract_tool_calls("Grep", pattern=None)
)
def search_patterns(records: DataFrame, limit: int = 30) -> DataFrame:
    """Return the agent's most frequent search patterns."""
    by_pattern = records.select("session_id", F.inline("searches")).groupBy("pattern")
    return sort_descending(
        by_pattern.agg(F.count("*").alias("times"), session_count()), "times", limit
    )


@requires_fields(
    "type",
    "tool_calls",
    tasks=lambda: extract_tool_calls(
        "Task", subagent_type=None, prompt=TASK_PREVIEW_CHARS
    ),
)
def subagent_usage(records: DataFrame, limit: int = 30) -> DataFrame:
    """Return the most frequent subagent tasks, grouped by subagent type and prompt prefix."""
    tasks = records.select(F.inline("tasks")).select("subagent_type", "prompt")
    return _most_frequent(tasks.toDF("subagent", "prompt_preview"), limit)


@requires_fields("history_project", "display")
def prompt_history(records: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest prompt history entries, using each entry's own project field."""
    entries = records.filter(F.col("path").endswith("history.jsonl")).select(
        F.date_trunc("second", "ts").alias("ts"),
        F.col("history_project").alias("project"),
        F.substring("display", 1, HISTORY_PREVIEW_CHARS).alias("prompt"),
    )
    return sort_descending(entries, "ts", limit)


REPORTS = (
    overview,
    daily_activity,
    project_activity,
    model_usage,
    tool_usage,
    hourly_activity,
    tokens_per_turn,
    longest_sessions,
    top_sessions_by_tokens,
    first_questions,
    slowest_turns,
    turn_duration_by_project,
    weekly_tokens,
    pr_links,
    session_summaries,
    git_branches,
    client_versions,
    cache_hit_ratio,
    shell_commands,
    files_touched,
    search_patterns,
    subagent_usage,
    prompt_history,
)
