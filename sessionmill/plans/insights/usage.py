"""Usage metrics: team rollups, subagent share, version adoption and session concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.functions.numbers import safe_ratio
from sessionmill.functions.times import week_start
from sessionmill.operators.ordered import RunningTotal, with_window_columns
from sessionmill.operators.ranking import first_per_key
from sessionmill.plans.records.kinds import (
    TOKEN_COLUMNS,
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


@requires_fields("type", "user_name", "team", *TOKEN_COLUMNS)
def usage_by_team(records: DataFrame) -> DataFrame:
    """Roll up assistant messages, sessions and tokens by `level`: 'user', 'team' and 'all'."""
    # Pre-aggregate by session so that the rollup does not triple every input record.
    sessions = (
        records.filter(is_assistant())
        .groupBy(
            "team", "user_name", F.nullif("session_id", F.lit("")).alias("session")
        )
        .agg(F.count("*").alias("messages"), *sum_columns(*TOKEN_COLUMNS))
    )
    level = F.when(F.grouping("team") == 1, "all").when(
        F.grouping("user_name") == 1, "team"
    )
    totals = sessions.rollup("team", "user_name").agg(
        level.otherwise("user").alias("level"),
        F.count_distinct("session").alias("sessions"),
        *sum_columns("messages", *TOKEN_COLUMNS),
    )
    # A rollup of empty input has no rows, so add a placeholder to always report the grand total.
    placeholder = records.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("level")
    )
    return (
        totals.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("level", "team", "user_name")
        .agg(*sum_columns("messages", "sessions", *TOKEN_COLUMNS))
        .fillna(0)
    )


@requires_fields("type", "project", "by_subagent", "output_tokens")
def subagent_share(records: DataFrame) -> DataFrame:
    """Return the number of subagent files and their share of output tokens, per project."""
    file_totals = (
        records.filter(is_assistant())
        .groupBy(
            "project",
            F.when(F.col("by_subagent"), F.col("path")).alias("subagent_file"),
        )
        .agg(*sum_columns("output_tokens"))
    )
    is_subagent = F.col("subagent_file").isNotNull()
    total_tokens = F.sum("output_tokens")
    subagent_tokens = F.sum(F.when(is_subagent, F.col("output_tokens")).otherwise(0))
    return file_totals.groupBy("project").agg(
        F.count("subagent_file").alias("subagent_files"),
        (total_tokens - subagent_tokens).alias("main_tokens"),
        subagent_tokens.alias("subagent_tokens"),
        safe_ratio(subagent_tokens, total_tokens).alias("subagent_share"),
    )


@requires_fields("type", "version", "user_name")
def version_adoption(records: DataFrame) -> DataFrame:
    """Count users per week and client version, based on each user's latest message of the week."""
    is_valid = (
        is_user()
        & has_timestamp()
        & (F.col("version") != "")
        & (F.col("user_name") != "")
    )
    messages = records.filter(is_valid).withColumn("week", week_start("ts"))
    latest = first_per_key(
        messages, ["user_name", "week"], F.desc("ts"), F.desc("arrival")
    )
    versions = latest.groupBy("week", "version").agg(F.count("*").alias("users"))
    weekly_total = F.sum("users").over(Window.partitionBy("week"))
    return versions.withColumn("share", F.col("users") / weekly_total)


@requires_fields("type")
def concurrent_sessions(records: DataFrame) -> DataFrame:
    """Return each day's open session count, peak concurrency and the time it was first reached.

    A session is open from its first message to its last, inclusive. Concurrency is a running total
    over start and end events, evaluated at each event and at each midnight.
    """
    messages = records.filter(is_message() & has_session_id() & has_timestamp())
    spans = materialize(messages.groupBy("session_id").agg(*time_span()))
    # Timestamps have millisecond precision, so the exclusive end is 1 ms after the last message.
    exclusive_end = F.col("ended") + F.expr("INTERVAL 1 MILLISECOND")
    date_range = F.sequence(
        F.to_date(F.min("started")), F.to_date(F.max("ended"))
    ).alias("days")
    date_spine = spans.agg(date_range).select(F.explode("days").alias("day"))
    deltas = (
        spans.select(F.col("started").alias("at"), F.lit(1).alias("change"))
        .union(spans.select(exclusive_end, F.lit(-1)))
        .union(date_spine.select(F.to_timestamp("day"), F.lit(0)))
        .groupBy("at")
        .agg(*sum_columns("change"), F.count_if(F.col("change") == 1).alias("starts"))
    )
    concurrency = with_window_columns(
        deltas, [], [F.col("at")], level=RunningTotal(F.col("change"))
    )
    is_midnight = F.col("at") == F.date_trunc("day", "at")
    newly_open = F.when(is_midnight, F.col("level")).otherwise(F.col("starts"))
    daily = concurrency.groupBy(F.to_date("at").alias("day")).agg(
        F.sum(newly_open).alias("open_sessions"),
        F.max("level").alias("peak_sessions"),
        F.min_by("at", F.struct(-F.col("level"), "at")).alias("peak_at"),
    )
    return daily.filter(F.col("peak_sessions") > 0)
