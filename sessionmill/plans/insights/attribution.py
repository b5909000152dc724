"""Attribute responses to prompts, and link sessions to pull requests and history entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.times import millis_between
from sessionmill.operators.ordered import (
    NextNonNull,
    PreviousNonNull,
    with_window_columns,
)
from sessionmill.plans.records.kinds import (
    has_timestamp,
    has_session_id,
    is_assistant,
    is_message,
    is_prompt,
    is_user,
    message_counts,
    sum_columns,
)
from sessionmill.plans.records.typed import requires_fields
from sessionmill.sources.scratch import materialize


@requires_fields(
    "type", "has_text", "by_subagent", "tools", "output_tokens", "cache_read"
)
def prompt_costs(records: DataFrame) -> DataFrame:
    """Sum assistant messages, tool calls and tokens per prompt, up to the session's next prompt."""
    metrics = {
        "assistant_msgs": F.lit(1),
        "tool_calls": F.size("tools"),
        "output_tokens": F.col("output_tokens"),
        "cache_read": F.col("cache_read"),
    }
    events = records.filter(
        has_session_id() & has_timestamp() & (is_prompt() | is_assistant())
    ).select(
        *["session_id", "ts", "arrival"],
        is_assistant().alias("is_answer"),
        *[
            F.when(is_assistant(), cost).otherwise(0).alias(name)
            for name, cost in metrics.items()
        ],
    )
    prompt = F.when(~F.col("is_answer"), F.struct("arrival", "ts"))
    order = [F.col("ts"), F.col("is_answer"), F.col("arrival")]
    attributed = with_window_columns(
        events, ["session_id"], order, earlier=PreviousNonNull(prompt)
    )
    return (
        attributed.withColumn("prompt", F.coalesce(prompt, "earlier"))
        .filter(F.col("prompt").isNotNull())
        .groupBy("prompt.arrival", "session_id", "prompt.ts")
        .agg(*sum_columns(*metrics))
    )


@requires_fields("type", "pr_repo", "pr_number", "output_tokens")
def pr_effort(records: DataFrame) -> DataFrame:
    """Count linked sessions per pull request, and sum all their user messages and output tokens."""
    is_link = (
        (F.col("type") == "pr-link")
        & (F.col("pr_repo") != "")
        & (F.col("pr_number") > 0)
    )
    link = F.when(
        is_link,
        F.struct(F.col("pr_repo").alias("repo"), F.col("pr_number").alias("pr")),
    )
    # A single scan yields one row per (session, link), plus a null-link row with message totals.
    totals = materialize(
        records.filter(has_session_id() & (is_link | is_message()))
        .groupBy("session_id", link.alias("link"))
        .agg(F.min("ts").alias("ts"), *message_counts(), *sum_columns("output_tokens"))
    )
    links = totals.filter(F.col("link").isNotNull()).select(
        "session_id", "link.*", "ts"
    )
    session_totals = totals.filter(F.col("link").isNull()).drop("link", "ts")
    return (
        links.join(session_totals, "session_id", "left")
        .groupBy("repo", "pr")
        .agg(
            F.min("ts").alias("first_linked"),
            F.count("*").alias("sessions"),
            *sum_columns("user_msgs", "output_tokens"),
        )
        .fillna(0)
    )


def _hash_user_text(text: str) -> Column:
    """Return a SHA-256 hash of the user name and the given text column."""
    return F.unhex(F.sha2(F.concat(F.sha2("user_name", 256), text), 256))


@requires_fields(
    *("type", "user_name", "text", "display"),
    typed=lambda: F.when(
        F.col("path").endswith("/history.jsonl"), _hash_user_text("display")
    ),
    sent=lambda: F.when(is_user() & (F.col("text") != ""), _hash_user_text("text")),
)
def history_to_sessions(records: DataFrame, tolerance_ms: int = 60_000) -> DataFrame:
    """Match each history entry to the session of the nearest message with the same user and text.

    `session_id` and `gap_ms` are null if there is no match within the tolerance. Common texts such
    as "continue" would explode a join, so entries and messages share one time-ordered window per
    user and text, where only the previous and next message can be an entry's nearest match.
    """
    as_entry = _occurrence_struct(
        "typed", entry=F.col("arrival"), session_id=F.lit(None)
    )
    as_message = _occurrence_struct(
        "sent", entry=F.lit(None), session_id=F.col("session_id")
    )
    occurrences = F.array(
        as_entry, F.when(has_session_id() & has_timestamp(), as_message)
    )
    timeline = (
        records.select("ts", F.inline(occurrences))
        .dropna(subset="said")
        .groupBy("said", "ts", "entry")
        .agg(F.min("session_id").alias("session_id"))
    )
    message = F.when(F.col("entry").isNull(), F.struct("ts", "session_id"))
    entries = with_window_columns(
        timeline,
        ["said"],
        [F.col("ts"), F.col("entry")],
        before=PreviousNonNull(message),
        after=NextNonNull(message),
    ).filter(F.col("entry").isNotNull())

    def candidate(side: str) -> Column:
        gap = F.abs(millis_between("ts", f"{side}.ts"))
        return F.when(
            gap <= tolerance_ms, F.struct(gap.alias("gap_ms"), f"{side}.session_id")
        )

    matched = entries.withColumn(
        "nearest", F.least(candidate("before"), candidate("after"))
    )
    return matched.select(
        F.col("entry").alias("arrival"), "nearest.session_id", "nearest.gap_ms"
    )


def _occurrence_struct(hash_col: str, entry: Column, session_id: Column) -> Column:
    return F.struct(
        F.col(hash_col).alias("said"),
        entry.alias("entry"),
        session_id.alias("session_id"),
    )
