"""Streaming jobs for a labelling run. No rows are retracted, so Spark's state store suffices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.plans.labelling.labels import (
    LABEL_FIELDS,
    parse_label_lines,
    open_classification_table,
)
from sessionmill.plans.labelling.prompts import extract_marker_ids
from sessionmill.plans.labelling.replies import extract_reply_labels
from sessionmill.sources.scratch import materialize, materialized
from sessionmill.sources.tables import KeyedTable, TableSpec
from sessionmill.streaming.runner import Schedule, run_foreach_batch

LABEL_COUNTS = TableSpec(
    "session_id string, line_no bigint, times_labelled bigint, revision bigint",
    key=("session_id",),
)
BATCH_PROGRESS = TableSpec(
    "batch_id bigint, asked bigint, replies bigint, answered bigint, complete boolean, "
    "revision bigint",
    key=("batch_id",),
)


def stream_label_log(
    spark: SparkSession,
    label_log: DataFrame,
    database: str,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Upsert each session's latest label, by line number, into the classification table.

    The `label_counts` table stores that line number and the session's label count. Returns the
    join of both tables once the stream ends.
    """
    labels_table = open_classification_table(spark, database)
    counts_table = KeyedTable(spark, database, "label_counts", LABEL_COUNTS)
    latest_labels = (
        parse_label_lines(label_log)
        .groupBy("session_id")
        .agg(
            F.max_by(F.struct("line_no", *LABEL_FIELDS), "line_no").alias("label"),
            F.count("*").alias("times_labelled"),
        )
        .select("session_id", "label.*", "times_labelled")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as updates:
            labels_table.upsert_revision(updates)
            counts_table.upsert_revision(updates, batch_id)

    run_foreach_batch(counts_table, latest_labels, upsert_batch, schedule)
    joined = labels_table.current().join(counts_table.current(), "session_id")
    return joined.select("session_id", "line_no", *LABEL_FIELDS, "times_labelled")


def stream_replies(
    spark: SparkSession,
    replies: DataFrame,
    prompts: DataFrame,
    database: str,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Track each prompt's asked and answered session counts in `batch_progress` as replies arrive.

    Returns the contents of that table once the stream ends.
    """
    table = KeyedTable(spark, database, "batch_progress", BATCH_PROGRESS)
    batches = materialize(
        prompts.select(
            "batch_id", F.array_remove(extract_marker_ids(), "").alias("ids")
        )
    )
    batches = batches.withColumn("asked", F.size("ids"))
    is_complete = F.col("answered") == F.col("asked")
    initial_progress = batches.withColumns({"replies": F.lit(0), "answered": F.lit(0)})
    table.upsert_revision(initial_progress.withColumn("complete", is_complete), -1)

    # Deduplicate replies and answers so that redelivered ones are counted only once.
    asked_sessions = batches.select(
        "batch_id", "asked", F.explode("ids").alias("session_id")
    )
    reply_events = replies.join(batches, "batch_id").select(
        "batch_id", "asked", "reply_id"
    )
    answers = extract_reply_labels(replies).join(
        asked_sessions, ["batch_id", "session_id"]
    )
    events = reply_events.unionByName(
        answers.select(*asked_sessions.columns), allowMissingColumns=True
    )
    progress = (
        events.dropDuplicates()
        .groupBy("batch_id", "asked")
        .agg(
            F.count("reply_id").alias("replies"),
            F.count("session_id").alias("answered"),
        )
    )
    run_foreach_batch(
        table,
        progress.withColumn("complete", is_complete),
        table.upsert_revision,
        schedule,
    )
    return table.current().drop("revision")
