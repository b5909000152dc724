"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.plans.records.kinds import (
    extract_tool_calls,
    has_timestamp,
    is_message,
    is_turn_timing,
)
from sessionmill.plans.records.typed import requires_fields

# Output column -> (column to count distinct values of, window length in days).
_ACTIVE_WINDOWS = {
    "sessions_1d": ("session_id", 1),
    "sessions_7d": ("session_id", 7),
    "sessions_28d": ("session_id", 28),
    "users_28d": ("user_name", 28),
}
_PERCENTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# Frequent-item sketches are pre-aggregated into this many groups before the single-task merge.
_MERGE_GROUPS = 64


@requires_fields("type", "user_name")
def active_sessions(records: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate trailing 1-, 7- and 28-day distinct sessions and 28-day users for each active day.

    Each day is sketched once (HyperLogLog with 2**precision registers, 0.8% standard error by
    default), and the windows are unions of those sketches.
    """
    sketches = [
        F.hll_sketch_agg(F.nullif(name, F.lit("")), precision).alias(name)
        for name in ("session_id", "user_name")
    ]
    daily = records.filter(is_message() & has_timestamp()).groupBy("day").agg(*sketches)
    max_days = max(days for _, days in _ACTIVE_WINDOWS.values())
    exploded = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max_days - 1)))
    )

    def estimate_distinct(sketch: str, days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col(sketch)))
        )

    windows = exploded.groupBy(F.date_add("day", "age").alias("day")).agg(
        F.min("age").alias("idle_days"),
        *[
            estimate_distinct(*window).alias(name)
            for name, window in _ACTIVE_WINDOWS.items()
        ],
    )
    return windows.filter(F.col("idle_days") == 0).drop("idle_days")


@requires_fields("type", "subtype", "project", "duration_ms")
def turn_percentiles(records: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 turn durations per project. Rank error is at most 1/`accuracy`."""
    quantiles = F.percentile_approx(
        "duration_ms", list(_PERCENTILES.values()), accuracy
    )
    return (
        records.filter(is_turn_timing())
        .groupBy("project")
        .agg(
            F.count("*").alias("turns"),
            *[quantiles[index].alias(name) for index, name in enumerate(_PERCENTILES)],
        )
    )


@requires_fields(
    "type", "tool_calls", commands=lambda: extract_tool_calls("Bash", command=None)
)
def frequent_commands(records: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return shell commands with at least `min_share` of all calls, with estimated `times`.

    There are no false negatives, and no false positives below 0.8 * `min_share`. The count error
    is at most 0.1 * `min_share` of all calls. Only sketches are shuffled to count the commands.
    """
    # A sketch with k counters has an error below 3.5 / k of the total count.
    num_counters = int(35 / min_share)
    max_items = int(2 / min_share)
    commands = records.select(F.inline("commands")).filter(F.col("command") != "")
    partial_sketches = (
        commands.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(command, {num_counters})").alias("sketch"),
            F.count("*").alias("calls"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global merge would fail on it.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("calls").alias("calls"),
    )
    top_k = merged.select(
        "calls",
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items})")).alias(
            "cmd", "times"
        ),
    )
    return top_k.filter(F.col("times") >= 0.9 * min_share * F.col("calls")).drop(
        "calls"
    )
