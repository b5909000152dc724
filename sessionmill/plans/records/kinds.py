"""Shared predicates, aggregates and column expressions for typed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionmill.plans.records.typed import TOOL_ARGUMENTS

# Placeholder model name on client-generated messages.
SYNTHETIC_MODEL = "<synthetic>"
TOKEN_COLUMNS = ("input_tokens", "output_tokens", "cache_read", "cache_creation")


def is_user() -> Column:
    """Match user records, which include both prompts and tool results."""
    return F.col("type") == "user"


def is_assistant() -> Column:
    """Match assistant records."""
    return F.col("type") == "assistant"


def is_message() -> Column:
    """Match user and assistant records, regardless of content."""
    return F.col("type").isin("user", "assistant")


def is_model_response() -> Column:
    """Match assistant records whose model is neither missing nor synthetic."""
    return is_assistant() & ~F.col("model").isin("", SYNTHETIC_MODEL)


def is_turn_timing() -> Column:
    """Match system records that report the duration of an agent turn."""
    return (F.col("type") == "system") & (F.col("subtype") == "turn_duration")


def is_prompt() -> Column:
    """Match user records with human-written text, excluding subagent tasks."""
    return is_user() & F.col("has_text") & ~F.col("by_subagent")


def has_session_id() -> Column:
    """Match records with a non-empty session ID."""
    return F.col("session_id") != ""


def has_timestamp() -> Column:
    """Match records with a valid timestamp."""
    return F.col("ts").isNotNull()


def reading_order() -> list[Column]:
    """Return ascending sort keys that order a session's records by timestamp, nulls last."""
    return [
        F.col("ts").isNull().alias("undated"),
        F.col("ts"),
        F.col("uuid"),
        F.col("arrival"),
    ]


def reading_order_bucket() -> Column:
    """Return a bucket key that splits a session into contiguous ranges of `reading_order`.

    Records are bucketed by hour, or by UUID prefix if they have no timestamp.
    """
    ts_is_null = F.col("ts").isNull()
    return F.struct(
        ts_is_null.alias("undated"),
        F.date_trunc("hour", "ts").alias("hour"),
        F.when(ts_is_null, F.substring("uuid", 1, 3)).alias("uuid_start"),
    )


def first_question(text: Column) -> Column:
    """Return an aggregate for the first non-empty user `text` in `reading_order`."""
    is_question = is_user() & (text != "")
    first = F.min(F.when(is_question, F.struct(*reading_order(), text.alias("text"))))
    return first["text"].alias("question")


def message_counts() -> list[Column]:
    """Return the `user_msgs` and `assistant_msgs` count aggregates."""
    return [
        F.count_if(is_user()).alias("user_msgs"),
        F.count_if(is_assistant()).alias("assistant_msgs"),
    ]


def session_count() -> Column:
    """Return an exact distinct count of session IDs, where '' counts as one ID."""
    return F.count_distinct("session_id").alias("sessions")


def time_span(start_alias: str = "started", end_alias: str = "ended") -> list[Column]:
    """Return aggregates for the earliest and latest timestamps."""
    return [F.min("ts").alias(start_alias), F.max("ts").alias(end_alias)]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def tool_arguments(block: Column) -> list[Column]:
    """Extract a content block's `tool` and the arguments used by reports, defaulting to ''."""
    fields = {"tool": block["name"]} | {
        name: block["input"][name] for name in TOOL_ARGUMENTS
    }
    return [F.coalesce(field, F.lit("")).alias(name) for name, field in fields.items()]


def extract_tool_calls(*tools: str, **arg_limits: int | None) -> Column:
    """Extract a record's calls to `tools` as structs of `tool` and the requested arguments.

    `arg_limits` maps each argument name to a maximum length, or to None for no truncation.
    """

    def project_call(call: Column) -> Column:
        values = {
            name: F.coalesce(call["input"][name], F.lit("")) for name in arg_limits
        }
        truncated = {
            name: F.substring(values[name], 1, limit)
            for name, limit in arg_limits.items()
            if limit
        }
        fields = {"tool": call["name"]} | values | truncated
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    matching_calls = F.filter("tool_calls", lambda call: call["name"].isin(*tools))
    return F.when(is_assistant(), F.transform(matching_calls, project_call))
