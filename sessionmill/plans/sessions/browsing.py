"""Session indexing, search and transcript access."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionmill.plans.labelling.labels import FLAG_REASONS, FLAGS
from sessionmill.plans.records.kinds import (
    first_question,
    has_session_id,
    is_assistant,
    is_message,
    is_user,
    message_counts,
    reading_order,
    reading_order_bucket,
    sum_columns,
    time_span,
)
from sessionmill.plans.records.typed import requires_fields, typed_records
from sessionmill.plans.reports.standard import QUESTION_PREVIEW_CHARS
from sessionmill.sources.outputs import publish, read_published

# Number of transcript partitions, hashed by session id. Readers and writers must agree.
TRANSCRIPT_SHARDS = 32


@requires_fields(
    *("type", "project", "output_tokens", "text"),
    preview=lambda: F.substring("text", 1, QUESTION_PREVIEW_CHARS),
)
def session_index(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Summarize each session with messages: project, time span, counts, first question, flags."""
    sessions = (
        records.filter(is_message() & has_session_id())
        .groupBy("session_id")
        .agg(
            F.min("project").alias("project"),
            *time_span(),
            *message_counts(),
            *sum_columns("output_tokens"),
            first_question(F.col("preview")),
        )
    )
    return sessions.join(labels.select("session_id", *FLAGS), "session_id", "left")


@requires_fields("type", "text", "tools")
def write_transcripts(records: DataFrame, folder: str) -> DataFrame:
    """Publish every message with its `tools` and `seq`, a 1-based sequence number per session.

    Files are sorted by session id and `seq`, so fetching a page of even the longest transcript
    reads only one partition's Parquet footers and a few data pages.
    """
    messages = records.filter(is_message() & has_session_id()).select(
        reading_order_bucket().alias("slice"),
        F.col("type").alias("role"),
        *["session_id", "ts", "uuid", "arrival", "text", "tools"],
    )
    # Number each session slice independently. An extra row per slice holds its starting offset.
    count = F.count("*")
    offset = (
        F.sum(count).over(Window.partitionBy("session_id").orderBy("slice")) - count
    )
    offsets = messages.groupBy("session_id", "slice").agg(offset.alias("earlier"))

    # Each task handles one shard; a long session's slices are distributed over that shard's tasks.
    shuffle_partitions = int(
        records.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tasks_per_shard = shuffle_partitions // TRANSCRIPT_SHARDS + 1
    shard = _shard_id(F.col("session_id"))
    task = shard * tasks_per_shard + F.pmod(
        F.hash("session_id", "slice"), F.lit(tasks_per_shard)
    )
    slice_window = Window.partitionBy("task", "session_id", "slice").orderBy(
        F.asc_nulls_last("earlier"), *reading_order()
    )
    numbered_messages = (
        messages.unionByName(offsets, allowMissingColumns=True)
        .withColumns({"shard": shard, "task": task})
        .repartitionById(TRANSCRIPT_SHARDS * tasks_per_shard, "task")
        .withColumn(
            "seq",
            F.first("earlier").over(slice_window)
            + F.row_number().over(slice_window)
            - 1,
        )
        .filter(F.col("earlier").isNull())
    )
    transcripts = numbered_messages.select(
        "session_id", "seq", "role", "ts", "text", "tools", "shard"
    )
    sorted_transcripts = transcripts.sortWithinPartitions("shard", "session_id", "seq")
    return publish(sorted_transcripts, folder, partition="shard").drop("shard")


def read_transcript(
    spark: SparkSession, folder: str, session_id: str, first: int = 1, count: int = 200
) -> DataFrame:
    """Read up to `count` messages of a published transcript, from sequence number `first`."""
    page_filter = (
        (F.col("shard") == _shard_id(F.lit(session_id)))
        & (F.col("session_id") == session_id)
        & F.col("seq").between(first, first + count - 1)
    )
    return (
        read_published(spark, folder).filter(page_filter).drop("shard").orderBy("seq")
    )


def _shard_id(session_id: Column) -> Column:
    return F.pmod(F.xxhash64(session_id), F.lit(TRANSCRIPT_SHARDS)).cast("int")


def search_sessions(raw: DataFrame, phrase: str) -> DataFrame:
    """Count the messages containing `phrase` per session, ignoring ASCII case.

    Matching runs before deduplication to avoid shuffling message text.
    """
    contains_phrase = F.col("text").rlike(f"(?i){re.escape(phrase)}")
    records = typed_records(raw, ["type", "text"], mentions=contains_phrase)
    hits = records.filter(is_message() & has_session_id() & F.col("mentions"))
    return hits.groupBy("session_id").agg(
        F.count_if(is_user()).alias("user_hits"),
        F.count_if(is_assistant()).alias("assistant_hits"),
        *time_span("first_hit", "last_hit"),
    )


@requires_fields("project", "user_name", "team")
def flagged_sessions(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per stored session and raised flag, with the reason and session owner."""
    flag_structs = [
        F.struct(
            F.lit(flag).alias("flag"),
            F.col(reason_col).alias("detail"),
            F.col(flag).alias("raised"),
        )
        for flag, reason_col in FLAG_REASONS.items()
    ]
    owner = F.max_by(F.struct("user_name", "team", "project"), "arrival")
    sessions = (
        records.filter(has_session_id())
        .groupBy("session_id")
        .agg(owner.alias("owner"), F.max("ts").alias("last_seen"))
    )
    flags = sessions.join(labels, "session_id").select(
        "*", F.inline(F.array(*flag_structs))
    )
    return flags.filter("raised").select(
        "session_id", "flag", "detail", "owner.*", "last_seen"
    )
