"""Parse session labels from JSON lines and store them in the classification table."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.functions.json_fields import (
    as_boolean,
    as_string,
    is_blank,
    or_empty,
    parse_object,
    explode_non_null,
)
from sessionmill.operators.ranking import latest_per_key
from sessionmill.session import configure
from sessionmill.sources.labelling_files import append_label_log
from sessionmill.sources.scratch import materialized
from sessionmill.sources.tables import KeyedTable, TableSpec

# The fields of a label line besides session_id: four flags, each mapped to its reason field.
FLAG_REASONS = {
    "remarkable": "remarkable_reason",
    "user_corrected_agent": "correction_detail",
    "agent_was_right": "agent_right_detail",
    "sensitive_info": "sensitive_detail",
}
FLAGS = tuple(FLAG_REASONS)
LABEL_FIELDS = tuple(name for pair in FLAG_REASONS.items() for name in pair)
LABEL_COLUMNS = ", ".join(
    f"{flag} boolean, {reason} string" for flag, reason in FLAG_REASONS.items()
)

# A label's reasons may be '' but never null. A row with null reasons is a tombstone for the label.
CLASSIFICATION_LAYOUT = TableSpec(
    f"session_id string, {LABEL_COLUMNS}, revision bigint",
    key=("session_id",),
    present="sensitive_detail IS NOT NULL",
)


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Parse `line` into label columns, keeping only JSON objects with a string session_id.

    Non-boolean flags become null. Non-string reasons become ''.
    """
    labels = _with_label_fields(lines, explode_non_null(_parse_label()))
    return labels.filter(F.col("session_id").isNotNull()).drop("line", "label")


def latest_labels(log: DataFrame) -> DataFrame:
    """Return the latest label per session. A later log line fully replaces earlier ones."""
    latest = latest_per_key(parse_label_lines(log), ["session_id"], "line_no")
    return latest.select("session_id", *LABEL_FIELDS)


def labelled_ids(log: DataFrame) -> DataFrame:
    """Return the distinct session ids that have a label in the log."""
    return parse_label_lines(log).select("session_id").distinct()


def open_classification_table(
    spark: SparkSession, database: str, name: str = "classification"
) -> KeyedTable:
    """Open the label table, keyed by session, creating it if it does not exist."""
    return KeyedTable(spark, database, name, CLASSIFICATION_LAYOUT)


def load_label_log(table: KeyedTable, log: DataFrame) -> None:
    """Upsert the log's labels by session. Loading the same log again is idempotent."""
    table.upsert_revision(latest_labels(log))


def store_labels(labels: DataFrame, table: KeyedTable, log_folder: str) -> int:
    """Append one label per session to the JSONL log, upsert them, and return the table's revision.

    The log is written first, so the table can always be restored by replaying it.
    """
    with materialized(labels.select("session_id", *LABEL_FIELDS)) as new_labels:
        if not new_labels.isEmpty():
            append_label_log(new_labels, log_folder)
        return table.upsert_revision(new_labels)


def invalidate_labels(table: KeyedTable, sessions: DataFrame) -> None:
    """Write tombstones so that these sessions count as unlabelled until they get a new label."""
    null_fields = dict.fromkeys(LABEL_FIELDS, F.lit(None))
    table.upsert_revision(sessions.select("session_id").withColumns(null_fields))


def audit_label_log(log: DataFrame) -> DataFrame:
    """Count log `lines` by outcome: 'current', 'superseded', 'blank', 'malformed' or 'no_id'."""
    error_type = (
        F.when(is_blank(F.col("line")), "blank")
        .when(F.col("label").isNull(), "malformed")
        .when(F.col("session_id").isNull(), "no_id")
    )
    line_counts = (
        _with_label_fields(log, _parse_label())
        .groupBy("session_id", error_type.alias("fault"))
        .agg(
            F.count("*").alias("n"),
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
        )
    )
    # A session's last line is its current label and all its other lines are superseded.
    valid = F.array(
        _outcome_struct(F.lit("current"), F.lit(1), F.col("last")),
        _outcome_struct(F.lit("superseded"), F.col("n") - 1, F.col("first")),
    )
    invalid = F.array(_outcome_struct(F.col("fault"), F.col("n"), F.col("first")))
    return (
        line_counts.select(
            F.inline(F.when(F.col("fault").isNull(), valid).otherwise(invalid))
        )
        .filter(F.col("lines") > 0)
        .groupBy("outcome")
        .agg(
            F.sum("lines").alias("lines"), F.min("first_line_no").alias("first_line_no")
        )
    )


def _outcome_struct(outcome: Column, count: Column, first_line: Column) -> Column:
    return F.struct(
        outcome.alias("outcome"),
        count.alias("lines"),
        first_line.alias("first_line_no"),
    )


def _with_label_fields(lines: DataFrame, label: Column) -> DataFrame:
    configure(lines.sparkSession)
    return lines.withColumn("label", label).withColumns(_label_columns())


@cache
def _parse_label() -> Column:
    schema = ", ".join(f"{name}: variant" for name in ("session_id", *LABEL_FIELDS))
    return parse_object(F.col("line"), schema)


@cache
def _label_columns() -> dict[str, Column]:
    label = F.col("label")
    fields = {"session_id": as_string(label["session_id"])}
    for flag, reason in FLAG_REASONS.items():
        fields |= {
            flag: as_boolean(label[flag]),
            reason: or_empty(as_string(label[reason])),
        }
    return fields
