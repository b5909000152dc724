"""Aggregations that profile the log's contents, users and missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.functions.numbers import percentage, safe_ratio
from sessionmill.functions.paths import project_of
from sessionmill.functions.times import seconds_between, week_start
from sessionmill.plans.records.kinds import (
    TOKEN_COLUMNS,
    has_timestamp,
    has_session_id,
    is_assistant,
    is_model_response,
    is_prompt,
    is_turn_timing,
    session_count,
    sum_columns,
    time_span,
)
from sessionmill.plans.records.queries import load_raw, load_records
from sessionmill.plans.records.storage import content_blocks


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of token totals across all assistant messages."""
    records = load_records(spark, data_dir, ["type", *TOKEN_COLUMNS])
    return records.filter(is_assistant()).agg(*sum_columns(*TOKEN_COLUMNS)).fillna(0)


def tokens_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum assistant message tokens per user."""
    records = load_records(spark, data_dir, ["type", "user_name", *TOKEN_COLUMNS])
    assistant_messages = records.filter(is_assistant())
    return assistant_messages.groupBy("user_name").agg(*sum_columns(*TOKEN_COLUMNS))


def models_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses and sum output tokens per project and model."""
    records = load_records(
        spark, data_dir, ["type", "model", "project", "output_tokens"]
    )
    by_project_model = records.filter(is_model_response()).groupBy("project", "model")
    return by_project_model.agg(
        F.count("*").alias("messages"), *sum_columns("output_tokens")
    )


def answer_size_per_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean output tokens per response by client version. Missing usage counts as 0."""
    records = load_records(
        spark, data_dir, ["type", "model", "version", "output_tokens"]
    )
    by_version = records.filter(is_model_response()).groupBy("version")
    return by_version.agg(F.avg("output_tokens").alias("avg_output"))


def cache_hits_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's cache hit percentage: tokens read out of tokens read or created."""
    records = load_records(
        spark, data_dir, ["type", "model", "cache_read", "cache_creation"]
    )
    read = F.sum("cache_read")
    created = F.sum("cache_creation")
    by_model = records.filter(is_model_response()).groupBy("model")
    return by_model.agg(percentage(read, read + created).alias("cache_hit_pct"))


def team_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users and projects per team."""
    records = load_records(spark, data_dir, ["team", "user_name", "project"])
    distinct_df = records.select("team", "user_name", "project").distinct()
    return distinct_df.groupBy("team").agg(
        F.count_distinct("user_name").alias("users"),
        F.count_distinct("project").alias("projects"),
    )


def records_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per type."""
    records = load_records(spark, data_dir, ["type"])
    return records.groupBy("type").agg(F.count("*").alias("records"))


def blocks_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count content blocks per record type and block type."""
    records = load_records(spark, data_dir, ["type", "blocks"])
    by_type = content_blocks(records).groupBy("record_type", "block_type")
    return by_type.agg(F.count("*").alias("blocks"))


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records missing a session ID, valid timestamp or UUID, per record type."""
    records = load_records(spark, data_dir, ["type"])
    by_type = records.groupBy("type")
    return by_type.agg(
        F.count_if(~has_session_id()).alias("no_session"),
        F.count_if(~has_timestamp()).alias("no_time"),
        F.count_if(F.col("uuid") == "").alias("no_uuid"),
    )


def records_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per daily partition."""
    records = load_records(spark, data_dir, fields=())
    return records.groupBy("day").agg(F.count("*").alias("records"))


def sessions_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions with at least one record in each week."""
    records = load_records(spark, data_dir, fields=())
    valid_df = records.filter(has_session_id() & has_timestamp())
    return valid_df.groupBy(week_start("ts").alias("week")).agg(session_count())


def turns_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turn count and mean duration by hour of day, to identify peak hours."""
    records = load_records(spark, data_dir, ["type", "subtype", "duration_ms"])
    by_hour = records.filter(is_turn_timing()).groupBy(F.hour("ts").alias("hour"))
    return by_hour.agg(
        F.count("*").alias("turns"), F.avg("duration_ms").alias("avg_ms")
    )


def waiting_per_user(
    spark: SparkSession, data_dir: str, long_sec: int = 60
) -> DataFrame:
    """Return each user's total wait in minutes and percentage of turns longer than `long_sec`."""
    records = load_records(
        spark, data_dir, ["type", "subtype", "duration_ms", "user_name"]
    )
    long_turns = F.count_if(F.col("duration_ms") > long_sec * 1000)
    by_user = records.filter(is_turn_timing()).groupBy("user_name")
    return by_user.agg(
        (F.sum("duration_ms") / 60_000).alias("minutes"),
        (long_turns * 100 / F.count("*")).alias("long_turn_pct"),
    )


def session_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration in seconds, from its first record to its last."""
    records = load_records(spark, data_dir, fields=())
    by_session = records.filter(has_session_id()).groupBy("session_id")
    return by_session.agg(
        seconds_between(F.min("ts"), F.max("ts")).alias("duration_sec")
    )


def answers_per_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's ratio of assistant messages to prompts, or 0 if it has no prompts."""
    records = load_records(spark, data_dir, ["type", "has_text", "by_subagent"])
    by_session = records.filter(has_session_id()).groupBy("session_id")
    ratio = safe_ratio(F.count_if(is_assistant()), F.count_if(is_prompt()))
    return by_session.agg(ratio.alias("answers_per_prompt"))


def file_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest record timestamps per file."""
    records = load_records(spark, data_dir, fields=())
    return records.groupBy("path").agg(*time_span())


def file_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct source file path and the project it belongs to."""
    files = load_raw(spark, data_dir).select("path").distinct()
    return files.withColumn("project", project_of(F.col("path")))
