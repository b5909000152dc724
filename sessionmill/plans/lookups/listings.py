"""Record-level listings for drilling down into report aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.functions.numbers import safe_ratio
from sessionmill.operators.ranking import sort_descending
from sessionmill.plans.records.kinds import (
    TOKEN_COLUMNS,
    is_message,
    is_model_response,
    is_prompt,
    reading_order,
)
from sessionmill.plans.records.queries import load_records, with_insert_no
from sessionmill.plans.reports.standard import QUESTION_PREVIEW_CHARS


def _select_listing_columns(records: DataFrame, *extra_columns: str) -> DataFrame:
    return with_insert_no(records.select("arrival", "session_id", "ts", *extra_columns))


def records_of_kind(
    spark: SparkSession,
    data_dir: str,
    record_type: str = "system",
    subtype: str = "turn_duration",
) -> DataFrame:
    """Return records that exactly match the given type and subtype."""
    records = load_records(spark, data_dir, ["type", "subtype", "duration_ms"])
    condition = (F.col("type") == record_type) & (F.col("subtype") == subtype)
    return _select_listing_columns(records.filter(condition), "duration_ms")


def records_by_path(
    spark: SparkSession, data_dir: str, pattern: str = "%history.jsonl"
) -> DataFrame:
    """Return records whose source file path matches a LIKE pattern."""
    records = load_records(spark, data_dir, fields=())
    return _select_listing_columns(records.filter(F.col("path").like(pattern)), "path")


def message_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user and assistant records with their full text."""
    records = load_records(spark, data_dir, ["type", "text"])
    return _select_listing_columns(records.filter(is_message()), "type", "text")


def answer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model-generated assistant records, excluding synthetic messages."""
    records = load_records(spark, data_dir, ["type", "model", "output_tokens"])
    return _select_listing_columns(
        records.filter(is_model_response()), "model", "output_tokens"
    )


def thread_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return thread roots: records with a UUID and no parent."""
    records = load_records(spark, data_dir, ["type", "parent_uuid"])
    is_root = (F.col("uuid") != "") & (F.col("parent_uuid") == "")
    return _select_listing_columns(records.filter(is_root), "uuid", "type")


def prompt_previews(
    spark: SparkSession, data_dir: str, length: int = QUESTION_PREVIEW_CHARS
) -> DataFrame:
    """Return a truncated preview and the full character count of each prompt."""
    records = load_records(spark, data_dir, ["type", "text", "has_text", "by_subagent"])
    prompts = records.filter(is_prompt())
    preview_columns = {
        "preview": F.substring("text", 1, length),
        "characters": F.length("text"),
    }
    return _select_listing_columns(
        prompts.withColumns(preview_columns), *preview_columns
    )


def history_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history entry's time as raw epoch milliseconds and truncated to the second."""
    records = load_records(spark, data_dir, fields=())
    entries = records.filter(F.col("path").endswith("/history.jsonl"))
    return with_insert_no(entries).select(
        "insert_no", "ts_text", F.date_trunc("second", "ts").alias("typed_at")
    )


def context_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model response's context size in tokens and the fraction read from cache."""
    records = load_records(spark, data_dir, ["type", "model", *TOKEN_COLUMNS])
    context_tokens = (
        F.col("input_tokens") + F.col("cache_read") + F.col("cache_creation")
    )
    responses = (
        records.filter(is_model_response())
        .withColumn("context_tokens", context_tokens)
        .withColumn(
            "cached_share", safe_ratio(F.col("cache_read"), F.col("context_tokens"))
        )
    )
    return _select_listing_columns(responses, "context_tokens", "cached_share")


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records sorted by session, then by `reading_order`."""
    records = load_records(spark, data_dir, ["type"])
    return _select_listing_columns(
        records.orderBy("session_id", *reading_order()), "type"
    )


def largest_answers(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top `limit` model responses by output tokens."""
    return sort_descending(answer_list(spark, data_dir), "output_tokens", limit)
