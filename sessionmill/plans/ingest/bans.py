"""Purge banned sessions from a raw table and exclude them from future loads.

A row belongs to a banned session if its session ID matches. A row without a session ID, such as a
summary or history entry, matches if its file is `<session id>.jsonl`, or if it displays one of the
session's prompts for the same user within a minute of that prompt. The ban list therefore stores
session IDs plus each prompt's hash and timestamp. A ban persists even if the session is relabelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.plans.records.typed import typed_copies
from sessionmill.sources import outputs
from sessionmill.sources.tables import KeyedTable, TableSpec

# A row with a null prompt bans the session; the other rows record its prompt hashes.
BANS_LAYOUT = TableSpec(
    "session_id string, prompt string, ts timestamp, revision bigint",
    key=("session_id", "prompt", "ts"),
)
_TABLE_SUFFIX = "_bans"
_MINUTE_MS = 60_000


class BanList:
    """A raw table's ban list, stored in a companion table that is created if missing."""

    def __init__(self, raw_table: KeyedTable) -> None:
        self._table = KeyedTable(
            raw_table.spark,
            raw_table.database,
            raw_table.name + _TABLE_SUFFIX,
            BANS_LAYOUT,
        )

    @staticmethod
    def exist_for(raw_table: KeyedTable) -> bool:
        return (
            outputs.get_current_run(raw_table.spark, raw_table.folder + _TABLE_SUFFIX)
            is not None
        )

    def add_sessions(self, sessions: DataFrame) -> None:
        """Ban each non-empty `session_id`."""
        valid_sessions = sessions.filter(F.col("session_id") != "")
        self._add(
            valid_sessions.select(
                "session_id", F.lit(None).alias("prompt"), F.lit(None).alias("ts")
            )
        )

    def note_prompts(self, rows: DataFrame) -> None:
        """Record the prompt hashes of banned sessions in the raw rows, across all record versions."""
        user_rows = rows.filter((F.col("type") == "user") & F.col("ts").isNotNull())
        banned_rows = typed_copies(
            user_rows.join(self._sessions(), "session_id", "left_semi"), ["text"]
        )
        prompts = banned_rows.filter(F.col("text") != "")
        self._add(
            prompts.select("session_id", _hash_prompt("text").alias("prompt"), "ts")
        )

    def allowed(self, rows: DataFrame) -> DataFrame:
        """Filter out rows of banned sessions, leaving the rest unchanged, including duplicates."""
        has_no_session = F.col("session_id") == ""
        file_stem = F.regexp_extract(
            F.substring_index("path", "/", -1), r"(?s)\A(.*)\.jsonl\z", 1
        )
        session_key = F.when(has_no_session, file_stem).otherwise(F.col("session_id"))
        rows = rows.join(
            self._sessions().toDF("banned"), session_key == F.col("banned"), "left_anti"
        )

        is_history_entry = (
            has_no_session & (F.col("display") != "") & F.col("ts").isNotNull()
        )
        ts_ms = F.unix_millis("ts")
        matches_prompt = (
            (_hash_prompt("display") == F.col("prompt"))
            & (F.floor(ts_ms / _MINUTE_MS) == F.col("minute"))
            & ((ts_ms <= F.col("until")) | (ts_ms >= F.col("since")))
        )
        allowed_entries = rows.filter(is_history_entry).join(
            self._reach().hint("rebalance"), matches_prompt, "left_anti"
        )
        return rows.filter(~is_history_entry).union(allowed_entries)

    def _sessions(self) -> DataFrame:
        return (
            self._table.history().filter(F.col("prompt").isNull()).select("session_id")
        )

    def _reach(self) -> DataFrame:
        """Return the match bounds for each prompt hash and one-minute bucket.

        Timestamps in a bucket up to `until` or from `since` onward are within a minute of the prompt.
        Each entry therefore joins to at most one row, however often a bot repeats its prompt.
        """
        ts_ms = F.unix_millis("ts")
        bucket_offset = F.col("step")
        return (
            self._table.history()
            .filter(F.col("prompt").isNotNull())
            .withColumn("step", F.explode(F.lit([-1, 0, 1])))
            .groupBy(
                "prompt", (F.floor(ts_ms / _MINUTE_MS) + bucket_offset).alias("minute")
            )
            .agg(
                F.max(F.when(bucket_offset >= 0, ts_ms + _MINUTE_MS)).alias("until"),
                F.min(F.when(bucket_offset < 0, ts_ms - _MINUTE_MS)).alias("since"),
            )
        )

    def _add(self, entries: DataFrame) -> None:
        self._table.upsert_revision(
            entries.subtract(self._table.history().select(*BANS_LAYOUT.key)), 0
        )


def erase_sensitive_sessions(raw_table: KeyedTable, labels: DataFrame) -> list[str]:
    """Ban the sessions labelled sensitive and rewrite the table without any banned session.

    Other rows are preserved, including superseded versions. Bans are persisted first and the table
    switches to its new files atomically, so an interrupted run is safe to retry.

    Returns the directories of previous table versions. No job reads them again, but they still
    contain the erased rows until your retention policy removes them.
    """
    bans = BanList(raw_table)
    bans.add_sessions(labels.filter(F.col("sensitive_info")))

    def remove_banned_rows(history: DataFrame) -> DataFrame:
        bans.note_prompts(history)
        return bans.allowed(history)

    raw_table.rewrite(remove_banned_rows)
    return outputs.list_superseded_runs(raw_table.spark, raw_table.folder)


def _hash_prompt(text_col: str) -> Column:
    return F.sha2(F.concat(F.sha2("user_name", 256), text_col), 256)
