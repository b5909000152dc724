"""Tool call analyses: outcomes, transitions and co-edited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.functions.times import millis_between
from sessionmill.operators.cooccurrence import find_frequent_pairs
from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.ordered import PreviousNonNull, with_window_columns
from sessionmill.plans.records.kinds import (
    extract_tool_calls,
    has_timestamp,
    has_session_id,
    is_assistant,
)
from sessionmill.plans.records.typed import requires_fields
from sessionmill.sources.scratch import materialize


def aggregate_call_results(events: DataFrame) -> DataFrame:
    """Aggregate tool results by session and call id into the first result time and `any_failed`."""
    return (
        events.filter(~F.col("is_call") & (F.col("call_id") != ""))
        .groupBy("session_id", "call_id")
        .agg(F.min("ts").alias("answered_at"), F.bool_or("failed").alias("any_failed"))
    )


@requires_fields("tool_events")
def tool_outcomes(records: DataFrame) -> DataFrame:
    """Return total, answered and failed call counts and the latency to first result, per tool.

    Results are joined to calls on session and call id. Null and negative latencies are excluded.
    """
    events = materialize(records.select("session_id", "ts", F.inline("tool_events")))
    results = aggregate_call_results(events)
    elapsed_ms = millis_between("ts", "answered_at")
    wait_ms = F.when(elapsed_ms >= 0, elapsed_ms)
    return (
        skew_join_aggregate(
            events.filter("is_call"), results, ["session_id", "call_id"], "left"
        )
        .groupBy("tool_name")
        .agg(
            F.count("*").alias("calls"),
            F.count("any_failed").alias("answered"),
            F.count_if("any_failed").alias("failed"),
            F.avg(wait_ms).alias("avg_wait_ms"),
            F.max(wait_ms).alias("max_wait_ms"),
        )
    )


@requires_fields("type", "tools")
def tool_transitions(records: DataFrame) -> DataFrame:
    """Count transitions between consecutive tool calls within the same session and file."""
    order = ["ts", "uuid", "arrival"]
    calls = records.filter(is_assistant() & has_session_id() & has_timestamp()).select(
        "session_id", "path", *order, F.posexplode("tools").alias("pos", "to_tool")
    )
    transitions = with_window_columns(
        calls,
        ["session_id", "path"],
        [F.col(name) for name in [*order, "pos"]],
        from_tool=PreviousNonNull(F.col("to_tool")),
    )
    pairs = transitions.dropna(subset="from_tool").groupBy("from_tool", "to_tool")
    from_total = F.sum("times").over(Window.partitionBy("from_tool"))
    return pairs.agg(F.count("*").alias("times")).withColumn(
        "share", F.col("times") / from_total
    )


@requires_fields(
    "type",
    "tool_calls",
    edits=lambda: extract_tool_calls("Edit", "Write", file_path=None),
)
def co_edited_files(records: DataFrame) -> DataFrame:
    """Return pairs of files that are edited together in at least two sessions.

    `overlap` is the Jaccard similarity: sessions that edit both over sessions that edit either.
    """
    edits = records.filter(has_session_id()).select("session_id", F.inline("edits"))
    valid_edits = edits.filter(F.col("file_path") != "")
    pairs = find_frequent_pairs(
        valid_edits.select("session_id", "file_path").toDF("basket", "item")
    )
    scored = pairs.select(
        "item_a", "item_b", "together", F.col("together") / F.col("either")
    )
    return scored.toDF("file_a", "file_b", "sessions", "overlap")
