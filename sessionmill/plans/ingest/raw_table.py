"""The raw table, which stores each ingested record in full with its source path and load metadata.

Validation already requires parsing each line, so its scalar fields are also stored as columns. Jobs
that do not need message content can then avoid reading or parsing the JSON again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.functions.paths import get_family_rank
from sessionmill.plans.ingest.bans import BanList
from sessionmill.plans.records.storage import get_unparseable_rows
from sessionmill.plans.records.typed import DEDUP_KEY, SCALAR_FIELDS, typed_copies
from sessionmill.sources.datasets import stream_files
from sessionmill.sources.filesystem import escape_glob
from sessionmill.sources.scratch import materialized
from sessionmill.sources.tables import KeyedTable, TableSpec

# Load order is derived from the line itself, not from its write time. Deduplication is therefore
# deterministic regardless of how loads are batched, reordered or retried.
ARRIVAL_TYPE = "struct<scan_id bigint, family int, path string, block_start bigint, line_no bigint>"
_LIGHT_COLUMNS = ", ".join(
    f"{name} {data_type}" for name, data_type in SCALAR_FIELDS.items()
)

RAW_LAYOUT = TableSpec(
    columns=(
        f"path string, data string, metadata string, arrival {ARRIVAL_TYPE}, "
        "session_id string, ts_text string, uuid string, keyless_id string, ts timestamp, "
        f"{_LIGHT_COLUMNS}, day date"
    ),
    key=(*DEDUP_KEY, "day"),
    order="arrival",
    partition="day",
    cluster="session_id",
)


class RawTable(KeyedTable):
    """A keyed table that filters out rows of banned sessions on upsert, regardless of the loader."""

    def upsert(self, rows: DataFrame) -> None:
        if not BanList.exist_for(self):
            super().upsert(rows)
            return
        bans = BanList(self)
        with materialized(rows.select(*self.history().columns)) as incoming_rows:
            bans.note_prompts(incoming_rows)
            super().upsert(bans.allowed(incoming_rows))


def open_raw_table(spark: SparkSession, database: str, table: str = "raw") -> RawTable:
    """Open the raw table, creating it and its database if missing."""
    return RawTable(spark, database, table, RAW_LAYOUT)


def stream_raw_table(table: KeyedTable) -> DataFrame:
    """Read the table as a stream. Compaction re-emits the current rows as duplicates."""
    schema = table.history().drop("day").schema
    rows = stream_files(table.spark, schema, f"{escape_glob(table.folder)}/run-*")
    return rows.withColumn("day", F.to_date("ts"))


def load_order() -> Column:
    """Build a line's load-order sort key: scan, family, path and position in the file."""
    family_rank = get_family_rank(F.col("family")).alias("family")
    return F.struct("scan_id", family_rank, "path", "block_start", "line_no").cast(
        ARRIVAL_TYPE
    )


def parse_raw_rows(
    lines: DataFrame, fields: Iterable[str] = SCALAR_FIELDS
) -> DataFrame:
    """Parse lines into raw table rows, dropping any line that is not exactly one JSON object.

    Requires columns `scan_id`, `metadata`, `family`, `path`, `block_start`, `line_no` and `line`.
    """
    raw = lines.withColumnRenamed("line", "data").withColumn("arrival", load_order())
    return typed_copies(raw, fields)


def upsert_changed_rows(table: KeyedTable, rows: DataFrame) -> None:
    """Upsert the rows from the latest scan that differ from their record's current version.

    A growing file is reread in full, so its old lines would otherwise accumulate as duplicates. Each
    line is compared with the current version, so it still supersedes a version from another file.
    """
    content_hash = F.sha2(
        F.to_json(F.struct("arrival.family", "path", "metadata", "data")), 256
    )
    with materialized(rows) as incoming_rows:
        existing_rows = table.matching(
            incoming_rows.select(*RAW_LAYOUT.key)
        ).withColumn("content", content_hash)
        latest_rows = table.resolved(incoming_rows.withColumn("content", content_hash))
        changed_rows = latest_rows.join(
            table.resolved(existing_rows).select("content"), "content", "left_anti"
        )
        table.upsert(changed_rows)


def import_rows(
    table: KeyedTable, raw: DataFrame, *, keep_unreadable: bool = False
) -> None:
    """Import raw rows with a numeric `arrival` from another store. They sort before every scan.

    With `keep_unreadable`, data that is not a JSON object is also stored, as a record with no fields.
    """
    null_col = F.lit(None)
    arrival = F.struct(null_col, null_col, null_col, null_col, "arrival").cast(
        ARRIVAL_TYPE
    )
    raw = raw.withColumn("arrival", arrival)
    rows = typed_copies(raw, SCALAR_FIELDS)
    if keep_unreadable:
        wrapper_cols = {"given": F.col("data"), "data": F.to_json(F.struct("data"))}
        unparseable_rows = typed_copies(
            get_unparseable_rows(raw).withColumns(wrapper_cols), SCALAR_FIELDS
        )
        rows = rows.unionByName(
            unparseable_rows.withColumn("data", F.col("given")).drop("given")
        )
    table.upsert(rows)


def classify_merge_actions(history: DataFrame, *columns: str) -> DataFrame:
    """Return the latest `columns` and the merge `action` for each record in a table's history.

    The action is 'kept' if the record was only imported, 'inserted' if it was only loaded from a
    scan, and 'replaced' if it was both.
    """
    is_from_scan = F.col("arrival.scan_id").isNotNull()
    action = F.when(F.bool_and(is_from_scan), "inserted").when(
        F.bool_or(is_from_scan), "replaced"
    )
    records = history.groupBy(*DEDUP_KEY).agg(
        F.max_by(F.struct(*columns), "arrival").alias("latest"),
        action.otherwise("kept").alias("action"),
    )
    return records.select("latest.*", "action")
