"""Track each machine's log file state between scans so that unchanged files can be skipped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.sources.tables import KeyedTable, TableSpec

FILE_STATE_LAYOUT = TableSpec(
    "log_root string, path string, scan_id bigint, modified_at timestamp, size_bytes bigint, "
    "metadata string",
    key=("path", "log_root"),
    order="scan_id",
    present="size_bytes IS NOT NULL",
)


def open_file_state(table: KeyedTable) -> KeyedTable:
    """Open the file state table associated with a raw table."""
    return KeyedTable(
        table.spark, table.database, f"{table.name}_files", FILE_STATE_LAYOUT
    )


def compare_with_state(
    listing: DataFrame, roots: DataFrame, scan_id: int, state: KeyedTable
) -> DataFrame:
    """Compare one scan's listing of `roots` with the stored state and add an `action` column.

    The action is 'new', 'changed' or 'unchanged'; a deleted file gets a row with 'gone'. Modification
    times are compared for equality rather than against a watermark, so a file restored with an old
    timestamp is still loaded. New metadata counts as a change, so it propagates to existing lines.
    """
    stored_state = state.current().join(roots, "log_root", "left_semi")
    previous_state = stored_state.select(
        "log_root", "path", _previous_state_struct("metadata")
    )
    file_actions = _detect_changes(
        listing, previous_state, ["log_root", "path"], "metadata"
    )
    return file_actions.withColumn("scan_id", F.lit(scan_id))


def compare_scans(scans: DataFrame, files: DataFrame, state: KeyedTable) -> DataFrame:
    """Compare each scan with its root's previous scan, or with the stored state if there is none."""
    # Each root has one row per scan, so window size grows with scan count, not log volume.
    root_window = Window.partitionBy("log_root").orderBy("scan_id")
    scan_pairs = scans.select(
        "scan_id", "log_root", F.lag("scan_id").over(root_window).alias("previous")
    )
    scanned_state = files.select(
        F.col("scan_id").alias("previous"), "path", _previous_state_struct()
    )
    stored_state = state.current().select("log_root", "path", _previous_state_struct())
    first_scans = scan_pairs.filter(F.col("previous").isNull())
    previous_state = scan_pairs.join(scanned_state, "previous").unionByName(
        first_scans.join(stored_state, "log_root")
    )
    return _detect_changes(
        files, previous_state.drop("previous"), ["scan_id", "log_root", "path"]
    )


def filter_files_to_read(file_actions: DataFrame) -> DataFrame:
    """Return the new and changed files."""
    return file_actions.filter(F.col("action").isin("new", "changed"))


def update_file_state(state: KeyedTable, file_actions: DataFrame) -> None:
    """Upsert file changes into the state table. Call only after the files' records are stored."""
    changes = file_actions.filter(F.col("action") != "unchanged")
    if not changes.isEmpty():
        state.upsert(changes)


def _previous_state_struct(*extra_cols: str) -> Column:
    return F.struct("modified_at", "size_bytes", *extra_cols).alias("was")


def _detect_changes(
    files: DataFrame, previous_state: DataFrame, join_keys: list[str], *extra_cols: str
) -> DataFrame:
    action = (
        F.when(F.col("size_bytes").isNull(), "gone")
        .when(F.col("was").isNull(), "new")
        .when(F.col("was") != _previous_state_struct(*extra_cols), "changed")
        .otherwise("unchanged")
    )
    return (
        files.join(previous_state, join_keys, "full")
        .withColumn("action", action)
        .drop("was")
    )
