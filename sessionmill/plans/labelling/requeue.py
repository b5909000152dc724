"""Invalidate stale labels and requeue sessions when a load changes their conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.plans.labelling.digests import TRIVIAL_LENGTH, build_digests
from sessionmill.plans.labelling.labels import invalidate_labels
from sessionmill.plans.records.kinds import has_session_id, is_message
from sessionmill.plans.records.typed import get_records_for_analyses, typed_records
from sessionmill.sources.labelling_files import read_digests, write_digests
from sessionmill.sources.outputs import get_current_run
from sessionmill.sources.scratch import materialize, materialized
from sessionmill.sources.tables import KeyedTable


def merge_and_requeue(
    raw_table: KeyedTable, rows: DataFrame, label_table: KeyedTable, queue_folder: str
) -> DataFrame:
    """Upsert raw rows, and requeue the sessions whose conversation changed for labelling.

    Their labels are invalidated, and their new digests are merged with those still pending in
    `queue_folder`. The upsert runs last, so retrying an interrupted run detects the same changes.

    Returns the changed sessions with `old_chars`, `new_chars`, `queued`, `label_withdrawn` and
    `was_shareable`.
    """
    with materialized(rows.select(raw_table.history().columns)) as incoming:
        affected_ids = materialize(
            incoming.filter(has_session_id()).select("session_id").distinct()
        )
        with materialized(
            _build_session_digests(
                raw_table.history().unionByName(incoming), affected_ids
            )
        ) as digests:
            changes = materialize(
                _diff_digests(
                    _build_session_digests(raw_table.history(), affected_ids),
                    digests,
                    label_table,
                )
            )
            if not changes.isEmpty():
                _enqueue_digests(digests, changes, label_table, queue_folder)
                invalidate_labels(label_table, changes.filter("label_withdrawn"))
        raw_table.upsert(incoming)
    return changes


def _build_session_digests(raw_history: DataFrame, session_ids: DataFrame) -> DataFrame:
    """Build digests, parsing only these sessions' messages. Raw summaries need no parsing."""
    session_records = get_records_for_analyses(
        skew_join_aggregate(raw_history, session_ids, ["session_id"], "left_semi"),
        build_digests,
    )
    is_summary = F.col("type") == "summary"
    ids_with_summary = raw_history.filter(is_summary).select("session_id").distinct()
    summary_candidates = typed_records(
        skew_join_aggregate(raw_history, ids_with_summary, ["session_id"], "left_semi"),
        (),
    )
    digest_input = session_records.filter(is_message()).unionByName(
        summary_candidates.filter(is_summary), allowMissingColumns=True
    )
    return build_digests(digest_input)


def _diff_digests(old: DataFrame, new: DataFrame, label_table: KeyedTable) -> DataFrame:
    def fingerprint(digests: DataFrame, prefix: str) -> DataFrame:
        return digests.filter(F.col("conversation") != "").select(
            "session_id",
            F.length("conversation").cast("bigint").alias(f"{prefix}_chars"),
            F.sha2("conversation", 256).alias(prefix),
        )

    return (
        fingerprint(old, "old")
        .join(fingerprint(new, "new"), "session_id", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .fillna(0, ["old_chars", "new_chars"])
        .join(label_table.current(), "session_id", "left")
        .select(
            *["session_id", "old_chars", "new_chars"],
            (F.col("new_chars") > TRIVIAL_LENGTH).alias("queued"),
            F.col("revision").isNotNull().alias("label_withdrawn"),
            F.col("sensitive_info").eqNullSafe(False).alias("was_shareable"),
        )
    )


def _enqueue_digests(
    digests: DataFrame, changes: DataFrame, label_table: KeyedTable, queue_folder: str
) -> None:
    pending = digests.join(changes.filter("queued"), "session_id", "left_semi")
    if get_current_run(label_table.spark, queue_folder):
        excluded_ids = changes.select("session_id").union(
            label_table.current().select("session_id")
        )
        backlog = read_digests(label_table.spark, queue_folder).join(
            excluded_ids, "session_id", "left_anti"
        )
        pending = pending.unionByName(backlog.drop("digest_no"))
    write_digests(pending, queue_folder)
