"""Parse labels from free-text model replies and find unanswered sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.ranking import first_per_key
from sessionmill.plans.labelling.labels import (
    LABEL_FIELDS,
    parse_label_lines,
    store_labels,
)
from sessionmill.plans.labelling.prompts import get_prompted_sessions
from sessionmill.sources.scratch import materialize
from sessionmill.sources.tables import KeyedTable

_BATCH_SESSION_KEY = ["batch_id", "session_id"]


def extract_reply_labels(replies: DataFrame) -> DataFrame:
    """Return one row per label line in each `reply`, with its 1-based line number as `line_pos`.

    Prose, code fences, truncated lines and null replies produce no rows.
    """
    lines = replies.select(
        "*", F.posexplode(F.split("reply", "\n")).alias("line_pos", "line")
    )
    return parse_label_lines(
        lines.drop("reply").withColumn("line_pos", F.col("line_pos") + 1)
    )


def parse_replies(replies: DataFrame, prompts: DataFrame) -> DataFrame:
    """Parse labels from replies, setting `in_batch` if the prompt included that session.

    Replies that were delivered more than once are deduplicated.
    """
    labels = first_per_key(
        extract_reply_labels(replies), ["reply_id", "line_pos"], F.asc("batch_id")
    )
    prompted_sessions = get_prompted_sessions(prompts).withColumn(
        "in_batch", F.lit(True)
    )
    joined = labels.join(prompted_sessions, _BATCH_SESSION_KEY, "left").fillna(
        {"in_batch": False}
    )
    return joined.select(
        "reply_id", "line_pos", *_BATCH_SESSION_KEY, *LABEL_FIELDS, "in_batch"
    )


def get_latest_reply_labels(labels: DataFrame) -> DataFrame:
    """Return the latest label for each session, ordered by reply and then by line."""
    return first_per_key(labels, ["session_id"], F.desc("reply_id"), F.desc("line_pos"))


def merge_reply_labels(
    replies: DataFrame, prompts: DataFrame, table: KeyedTable, log_folder: str
) -> DataFrame:
    """Upsert labels for prompted sessions, and return the table's labels with a merge `action`.

    The action is 'kept', 'inserted' or 'replaced'. Merging the same replies again leaves the
    labels unchanged.
    """
    accepted = get_latest_reply_labels(
        parse_replies(replies, prompts).filter("in_batch")
    )
    is_new_revision = F.col("revision") == store_labels(accepted, table, log_folder)
    action = F.when(F.bool_and(is_new_revision), "inserted").when(
        F.bool_or(is_new_revision), "replaced"
    )
    history_by_session = table.history().groupBy("session_id")
    return history_by_session.agg(
        F.max_by(F.struct(*LABEL_FIELDS), "revision").alias("label"),
        action.otherwise("kept").alias("action"),
    ).select("session_id", "label.*", "action")


def unanswered_sessions(
    prompts: DataFrame, replies: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the prompted sessions that have no label in either the replies or the label log.

    The `reason` is 'no_reply', 'unusable_reply' if no reply to the batch contains a label, or
    'omitted' if the model only labelled other sessions.
    """
    prompted_sessions = get_prompted_sessions(prompts).filter(F.col("session_id") != "")
    reply_keys = materialize(
        extract_reply_labels(replies).select(*_BATCH_SESSION_KEY).distinct()
    )
    answered_ids = reply_keys.join(
        prompted_sessions, _BATCH_SESSION_KEY, "left_semi"
    ).select("session_id")
    labelled_ids = answered_ids.union(
        parse_label_lines(log).select("session_id")
    ).distinct()
    batch_status = (
        replies.select("batch_id", F.lit(False).alias("usable"))
        .union(reply_keys.select("batch_id", F.lit(True)))
        .groupBy("batch_id")
        .agg(F.bool_or("usable").alias("usable"))
    )
    usable = F.col("usable")
    reason = (
        F.when(usable, "omitted").when(~usable, "unusable_reply").otherwise("no_reply")
    )
    unlabelled = skew_join_aggregate(
        prompted_sessions, labelled_ids, ["session_id"], "left_anti"
    )
    unlabelled_with_status = skew_join_aggregate(
        unlabelled, batch_status, ["batch_id"], "left"
    )
    return unlabelled_with_status.select(*_BATCH_SESSION_KEY, reason.alias("reason"))
