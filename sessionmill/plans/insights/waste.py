"""Token waste from expired caches and from retries of failing tool calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.times import millis_between
from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.ordered import (
    PreviousNonNull,
    RunningTotal,
    with_window_columns,
)
from sessionmill.plans.insights.tools import aggregate_call_results
from sessionmill.plans.records.kinds import (
    TOKEN_COLUMNS,
    has_timestamp,
    has_session_id,
    is_assistant,
    is_model_response,
    sum_columns,
    time_span,
)
from sessionmill.plans.records.typed import requires_fields
from sessionmill.sources.scratch import materialize

# Idle time bucket -> exclusive upper bound in minutes.
IDLE_BUCKET_MINUTES = {
    "under_1m": 1,
    "1m_to_5m": 5,
    "5m_to_1h": 60,
    "1h_or_more": float("inf"),
}
_EVENT_ORDER = ("ts", "uuid", "arrival")


@requires_fields("type", "model", "cache_read", "cache_creation")
def cache_misses_after_idle(records: DataFrame) -> DataFrame:
    """Aggregate cache misses and tokens by model and idle time bucket (`pause`).

    Idle time is measured from the model's previous turn in the same session and file. Tokens count
    as recreated if the previous turn had them cached and the current turn wrote them again.
    """
    read = F.col("cache_read")
    created = F.col("cache_creation")
    keys = ["session_id", "path", "model"]
    responses = records.filter(is_model_response() & has_session_id() & has_timestamp())
    turns = with_window_columns(
        responses.select(*keys, *_EVENT_ORDER, read, created),
        keys,
        [F.col(name) for name in _EVENT_ORDER],
        before=PreviousNonNull(F.struct("ts", (read + created).alias("cached"))),
    )
    idle_ms = millis_between("before.ts", "ts")
    buckets = [
        F.when(idle_ms < minutes * 60_000, name)
        for name, minutes in IDLE_BUCKET_MINUTES.items()
    ]
    evicted = F.coalesce(F.col("before.cached") - read, F.lit(0))
    return (
        turns.groupBy("model", F.coalesce(*buckets, F.lit("first")).alias("pause"))
        .agg(
            F.count("*").alias("turns"),
            F.count_if((read == 0) & (created > 0)).alias("misses"),
            *sum_columns("cache_read", "cache_creation"),
            F.sum(F.greatest(F.least(evicted, created), F.lit(0))).alias(
                "recreated_tokens"
            ),
        )
        .withColumn("avg_recreated", F.col("recreated_tokens") / F.col("turns"))
    )


@requires_fields("type", *TOKEN_COLUMNS, "call_inputs", "tool_events")
def retry_loops(records: DataFrame) -> DataFrame:
    """Return the runs in which a failed call was retried, with their `outcome` and tokens.

    Calls are grouped by session, file, tool and input, ignoring their description. A run ends at
    the first call that does not fail, and is identified by its first call.
    """
    base_cols = ["session_id", "path", "type", *_EVENT_ORDER, *TOKEN_COLUMNS]
    filtered = records.filter(has_session_id() & (F.size("tool_events") > 0))
    tool_records = materialize(
        filtered.select(*base_cols, "call_inputs", "tool_events")
    )
    results = aggregate_call_results(
        tool_records.select("session_id", "ts", F.inline("tool_events"))
    )
    calls = tool_records.filter(is_assistant() & has_timestamp()).select(
        *base_cols, F.inline("call_inputs")
    )

    keys = ["session_id", "path", "tool_name", "input_digest"]
    order = [*_EVENT_ORDER, "pos"]
    failed = F.col("any_failed")
    ends_run = (~failed.eqNullSafe(True)).cast("int")
    numbered = with_window_columns(
        skew_join_aggregate(calls, results, ["session_id", "call_id"], "left"),
        keys,
        [F.col(name) for name in order],
        ended_runs=RunningTotal(ends_run),
    )
    outcome = (
        F.when(failed, "failed").when(~failed, "recovered").otherwise("unanswered")
    )
    # Count a record's tokens once per run, even if it contains several of the run's calls.
    per_record = numbered.groupBy(
        *keys,
        (F.col("ended_runs") - ends_run).alias("run"),
        *_EVENT_ORDER,
        *TOKEN_COLUMNS,
    ).agg(
        F.min("pos").alias("pos"),
        F.count("*").alias("attempts"),
        F.max_by(outcome, "pos").alias("outcome"),
    )
    runs = per_record.groupBy(*keys, "run").agg(
        F.min(F.struct(*order)).alias("first"),
        F.max_by("outcome", F.struct(*order)).alias("outcome"),
        *time_span(),
        *sum_columns("attempts", *TOKEN_COLUMNS),
    )
    output_cols = [
        "session_id",
        "tool_name",
        "started",
        "ended",
        "attempts",
        "outcome",
        *TOKEN_COLUMNS,
    ]
    return runs.filter(F.col("attempts") > 1).select(
        "first.arrival", "first.pos", *output_cols
    )
