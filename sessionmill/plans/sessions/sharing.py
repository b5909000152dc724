"""Session export. Logs can contain arbitrary file contents, so sessions are excluded by default."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.json_fields import parse_fields
from sessionmill.plans.records.kinds import has_session_id
from sessionmill.plans.records.typed import (
    KEY_JSON_PATHS,
    parse_record_keys,
    typed_records,
)
from sessionmill.sources.scratch import materialize
from sessionmill.sources.shards import overwrite_shards

_RECORDS_PER_FILE = 200_000


def export_shareable_sessions(
    raw: DataFrame, labels: DataFrame, folder: str
) -> DataFrame:
    """Export the full records of sessions labelled non-sensitive as JSONL.

    Overwrites the previous export in `<folder>/sessions`, which removes any session that has
    since been labelled sensitive.

    Returns each session's `decision` ('exported', 'sensitive' or 'unreviewed'), its `records`
    count, and its `exported_records` count, which is read back from the output files.
    """
    is_sensitive = F.col("sensitive_info")
    decision = (
        F.when(is_sensitive, "sensitive")
        .when(~is_sensitive, "exported")
        .otherwise("unreviewed")
    )
    keyed_rows = parse_record_keys(raw).filter(has_session_id())
    sessions = materialize(
        typed_records(keyed_rows, ())
        .groupBy("session_id")
        .agg(F.count("*").alias("records"))
        .join(labels, "session_id", "left")
        .select("session_id", decision.alias("decision"), "records")
    )
    shareable_sessions = sessions.filter(F.col("decision") == "exported")
    num_files = (
        shareable_sessions.agg(F.sum("records")).first()[0] or 0
    ) // _RECORDS_PER_FILE + 1
    # Duplicates of a record share a session id, so it is safe to filter before deduplicating.
    shareable_records = typed_records(
        keyed_rows.join(shareable_sessions, "session_id", "left_semi"), ()
    )
    # Line breaks are safe to replace: in valid JSON they only occur as whitespace between tokens.
    lines = shareable_records.select(F.trim(F.regexp_replace("data", r"[\r\n]", " ")))
    written_lines = overwrite_shards(lines, f"{folder}/sessions", num_files)

    id_field = KEY_JSON_PATHS["session_id"]
    session_id = parse_fields(F.col("value"), f"{id_field}: string")[id_field].alias(
        "session_id"
    )
    exported_counts = written_lines.groupBy(session_id).agg(
        F.count("*").alias("exported_records")
    )
    return sessions.join(exported_counts, "session_id", "left").fillna(
        0, ["exported_records"]
    )
