"""Build digests: one row per session with its full conversation as text, used as model input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.ranking import latest_per_key
from sessionmill.plans.records.kinds import (
    has_session_id,
    is_message,
    message_counts,
    reading_order,
    reading_order_bucket,
    sum_columns,
)
from sessionmill.plans.records.typed import requires_fields, typed_records
from sessionmill.sources.labelling_files import read_digests, write_digests
from sessionmill.sources.scratch import materialize

# A conversation must have more characters than this to be worth labelling.
TRIVIAL_LENGTH = 50
# A Spark row is limited to 2 GiB. This leaves headroom for the other columns.
LONGEST_TEXT_BYTES = 2**31 - 2**24


def meaningful(digests: DataFrame, longer_than: int = TRIVIAL_LENGTH) -> DataFrame:
    """Filter to digests whose conversation is long enough to be worth labelling."""
    return digests.filter(F.length("conversation") > longer_than)


def latest_digests(digests: DataFrame) -> DataFrame:
    """Return the latest digest per session, to deduplicate exports that repeat a session."""
    return latest_per_key(digests, ["session_id"], "digest_no")


def merge_digests(digests: DataFrame) -> DataFrame:
    """Return the latest digest per session, with all its distinct conversations concatenated."""
    versions = latest_per_key(digests, ["session_id", "conversation"], "digest_no")
    latest_cols = [
        F.max_by(name, "digest_no").alias(name)
        for name in ("project", "summary", "user_msgs")
    ]
    conversation = _concat_ordered("conversation", F.col("digest_no")).alias(
        "conversation"
    )
    return versions.groupBy("session_id").agg(*latest_cols, conversation)


@requires_fields("type", "project", "summary", "text")
def build_digests(records: DataFrame) -> DataFrame:
    """Return one row per session with its `project`, `summary`, `user_msgs` and `conversation`.

    The conversation has a `<type>: <text>` line per message with text, and is never truncated.
    Raises a ValueError naming the session if a conversation exceeds Spark's size limit.
    """
    is_summary = (F.col("type") == "summary") & (F.col("summary") != "")
    line = F.when(F.col("text") != "", F.concat_ws(": ", "type", "text")).alias("line")
    filtered = materialize(
        records.filter((is_message() & has_session_id()) | is_summary).select(
            "session_id",
            "type",
            "path",
            "project",
            "summary",
            "ts",
            "uuid",
            "arrival",
            line,
        )
    )
    messages = filtered.filter(is_message()).withColumn(
        "bytes", F.octet_length("line") + 1
    )
    files = messages.groupBy("session_id", "path", "project").agg(
        *message_counts(), *sum_columns("bytes")
    )
    # Summaries have no session id, so join them on path to the sessions with messages in that file.
    max_summary = F.max("summary").alias("summary")
    summaries = filtered.filter(is_summary).groupBy("path").agg(max_summary)
    sessions = materialize(
        skew_join_aggregate(files, summaries, ["path"], "left")
        .groupBy("session_id")
        .agg(
            F.min("project").alias("project"),
            max_summary,
            *sum_columns("user_msgs", "bytes"),
        )
    )
    if oversized := sessions.filter(F.col("bytes") > LONGEST_TEXT_BYTES).first():
        raise ValueError(
            f"session {oversized.session_id} has {oversized.bytes} bytes, too many for a digest"
        )

    # Sort a long session's messages in parallel by bucket; the final task only concatenates chunks.
    return (
        messages.groupBy("session_id", reading_order_bucket().alias("slice"))
        .agg(_concat_ordered("line", *reading_order()).alias("stretch"))
        .groupBy("session_id")
        .agg(
            F.coalesce(_concat_ordered("stretch", F.col("slice")), F.lit("")).alias(
                "conversation"
            )
        )
        .join(sessions, "session_id")
        .select("session_id", "project", "summary", "user_msgs", "conversation")
    )


def export_digests(raw: DataFrame, folder: str) -> DataFrame:
    """Write the digests as JSON for prompt preparation, and return them read back from `folder`."""
    write_digests(build_digests(typed_records(raw, build_digests.fields)), folder)
    return read_digests(raw.sparkSession, folder).drop("digest_no")


def _concat_ordered(text: str, *order: Column) -> Column:
    """Aggregate non-null texts in order into a newline-separated string, or null if it is empty."""
    texts = F.collect_list(F.when(F.col(text).isNotNull(), F.struct(*order, text)))
    return F.nullif(F.array_join(F.sort_array(texts)[text], "\n"), F.lit(""))
