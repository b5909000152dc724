"""Cost and outcome metrics for tasks delegated to subagents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.json_fields import or_empty
from sessionmill.functions.times import millis_between
from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.ordered import PreviousNonNull, with_window_columns
from sessionmill.plans.insights.tools import aggregate_call_results
from sessionmill.plans.records.kinds import (
    has_timestamp,
    has_session_id,
    is_assistant,
    is_message,
    is_user,
    sum_columns,
    time_span,
)
from sessionmill.plans.records.typed import requires_fields
from sessionmill.sources.scratch import materialize


def _hash_task_prompt() -> Column:
    """Return a hash of the text if the record could be a subagent's task prompt, else null."""
    is_candidate = (
        is_user() & F.col("by_subagent") & has_timestamp() & (F.col("text") != "")
    )
    return F.when(is_candidate, F.sha2("text", 256))


def _subagent_calls() -> Column:
    """Return the record's tool calls that start a subagent, each with a hash of its prompt."""

    def to_task_struct(call: Column) -> Column:
        return F.struct(
            or_empty(call["id"]).alias("call_id"),
            or_empty(call["input"]["subagent_type"]).alias("subagent_type"),
            F.sha2(call["input"]["prompt"], 256).alias("brief"),
        )

    tasks = F.filter("tool_calls", lambda call: call["name"] == "Task")
    return F.when(is_assistant() & has_timestamp(), F.transform(tasks, to_task_struct))


@requires_fields(
    *("type", "by_subagent", "output_tokens", "text", "tool_calls", "tool_events"),
    brief=_hash_task_prompt,
    delegations=_subagent_calls,
)
def subagent_runs(records: DataFrame) -> DataFrame:
    """Return each subagent log's time span, tool calls, tokens and parent call, if one is found.

    The parent call is in another file of the same session, and its prompt equals the log's first
    message. If several calls match, the nearest in time is used.
    """
    messages = materialize(
        records.filter(is_message() & has_session_id()).select(
            *["session_id", "path", "type", "ts", "uuid", "arrival", "by_subagent"],
            *["output_tokens", "tool_events", "brief", "delegations"],
        )
    )
    task_prompt = F.when(
        F.col("brief").isNotNull(), F.struct("ts", "uuid", "arrival", "brief")
    )
    logs = materialize(
        messages.filter("by_subagent")
        .groupBy("session_id", "path")
        .agg(
            *time_span(),
            F.sum(F.when(is_assistant(), F.size("tool_events")).otherwise(0)).alias(
                "tool_calls"
            ),
            *sum_columns("output_tokens"),
            F.min(task_prompt).alias("opening"),
        )
    )
    call = F.struct(
        "ts", "path", "arrival", "pos", "task.call_id", "task.subagent_type"
    )
    calls = messages.select("*", F.posexplode("delegations").alias("pos", "task"))
    parent_calls = _match_nearest_calls(
        logs.select("session_id", "path", "opening.ts", "opening.brief"),
        calls.select("session_id", "path", "ts", "task.brief", call.alias("call")),
    )
    results = aggregate_call_results(
        messages.select("session_id", "ts", F.inline("tool_events"))
    )
    joined = skew_join_aggregate(
        parent_calls, results, ["session_id", "call_id"], "left"
    ).select(
        "session_id",
        "path",
        "call_id",
        "subagent_type",
        F.col("any_failed").eqNullSafe(True),
    )
    outcomes = joined.toDF("session_id", "path", "call_id", "subagent_type", "failed")
    return logs.drop("opening").join(outcomes, ["session_id", "path"], "left")


def _match_nearest_calls(logs: DataFrame, calls: DataFrame) -> DataFrame:
    """Match each log to the nearest call from another file with the same session and prompt.

    Bots repeat the same prompt many times, which would explode a join. Instead, logs and calls are
    unioned and windowed by session and prompt hash, in both time directions. In each direction, a
    log only needs the previous call or, if that is in its own file, the last one from another file.
    """
    call, prev_call = F.col("call"), F.col("before")
    timelines = (
        logs.unionByName(calls, allowMissingColumns=True)
        .dropna(subset="brief")
        .withColumn("direction", F.explode(F.lit([1, -1])))
    )
    keys = ["session_id", "brief", "direction"]
    signed_ts = F.col("direction") * F.unix_millis("ts")
    order = [signed_ts, call.isNull(), call["arrival"], -call["pos"], F.col("path")]
    timelines = with_window_columns(
        timelines, keys, order, before=PreviousNonNull(call)
    )
    other_file_call = F.when(call["path"] != prev_call["path"], prev_call)
    timelines = with_window_columns(
        timelines, keys, order, other=PreviousNonNull(other_file_call)
    )

    candidate = F.when(prev_call["path"] != F.col("path"), prev_call).otherwise(
        F.col("other")
    )
    rank = F.struct(
        -F.abs(millis_between("ts", call["ts"])), call["arrival"], -call["pos"]
    )
    return (
        timelines.filter(call.isNull() & candidate.isNotNull())
        .withColumn("call", candidate)
        .groupBy("session_id", "path")
        .agg(F.max_by(call, rank).alias("call"))
        .select("session_id", "path", "call.call_id", "call.subagent_type")
    )
