"""Load an entire fleet's scans, delivered as tables of scans, files and lines, in a single job."""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.json_fields import is_json
from sessionmill.functions.paths import SUBAGENT, get_log_family
from sessionmill.operators.ranking import first_per_key, latest_per_key
from sessionmill.plans.ingest import file_state
from sessionmill.plans.ingest.raw_table import parse_raw_rows
from sessionmill.plans.records.typed import DEDUP_KEY
from sessionmill.sources.scratch import materialize
from sessionmill.sources.tables import KeyedTable

logger = logging.getLogger(__name__)


def is_accepted() -> Column:
    """Return whether a scan can be loaded, meaning its metadata is null or valid JSON."""
    return F.col("metadata").isNull() | is_json(F.col("metadata"))


def filter_accepted_scans(scans: DataFrame) -> DataFrame:
    """Return the accepted scans, defaulting null metadata to `{}`."""
    return scans.filter(is_accepted()).fillna({"metadata": "{}"})


def with_family(df: DataFrame, scans: DataFrame) -> DataFrame:
    """Join files or lines to their scan and add a `family` column (null for non-log files)."""
    family = get_log_family(F.col("path"), F.col("log_root"))
    return df.join(scans, "scan_id").withColumn("family", family)


def log_files(files: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the scanned files that belong to a log family."""
    return with_family(files, scans).filter(F.col("family").isNotNull())


def log_lines(lines: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the scanned lines from log files, in the format of lines read directly from files."""
    return log_files(lines, scans).withColumn("block_start", F.lit(0))


def parse_loadable_rows(scans: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse the valid log lines of the accepted scans into raw table rows."""
    return parse_raw_rows(log_lines(lines, filter_accepted_scans(scans)))


def parse_loadable_keys(scans: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse only the record keys and timestamps of the lines that `load_scans` stores."""
    return parse_raw_rows(log_lines(lines, filter_accepted_scans(scans)), fields=())


def load_scans(table: KeyedTable, scans: DataFrame, lines: DataFrame) -> None:
    """Upsert the valid log lines of the accepted scans. Reloading a scan is idempotent."""
    _timed_upsert(table, parse_loadable_rows(scans, lines))


def upload_current_files(table: KeyedTable, scans: DataFrame, lines: DataFrame) -> None:
    """Upsert the sessions and history from each machine's latest scan, without metadata."""
    latest_scans = latest_per_key(scans, ["log_root"], "scan_id")
    untagged_scans = latest_scans.withColumn("metadata", F.lit(None).cast("string"))
    _timed_upsert(
        table,
        parse_raw_rows(
            log_lines(lines, untagged_scans).filter(F.col("family") != SUBAGENT.name)
        ),
    )


def load_changed_files(
    table: KeyedTable, scans: DataFrame, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Load only the new and changed files of the accepted scans; return each file's `action`."""
    scans = filter_accepted_scans(scans)
    state = file_state.open_file_state(table)
    file_actions = materialize(
        file_state.compare_scans(scans, log_files(files, scans), state)
    )
    files_to_read = file_state.filter_files_to_read(file_actions).select(
        "scan_id", "path", "family", "metadata"
    )
    lines_to_load = lines.join(files_to_read, ["scan_id", "path"]).withColumn(
        "block_start", F.lit(0)
    )
    _timed_upsert(table, parse_raw_rows(lines_to_load))
    file_state.update_file_state(state, file_actions)
    return file_actions.filter(F.col("action") != "gone").select(
        "scan_id", "path", "action"
    )


def with_load_counts(files: DataFrame, table: KeyedTable) -> DataFrame:
    """Add each scanned file's `lines_loaded` and `new_records` (records first seen in that file)."""
    history = table.history().withColumn("scan_id", F.col("arrival.scan_id"))
    first_versions = first_per_key(history, DEDUP_KEY, F.asc("arrival"))
    rows_by_metric = {"lines_loaded": history, "new_records": first_versions}
    for metric, rows in rows_by_metric.items():
        counts = rows.groupBy("scan_id", "path").agg(F.count("*").alias(metric))
        files = files.join(counts, ["scan_id", "path"], "left")
    return files.fillna(0, list(rows_by_metric))


def _timed_upsert(table: KeyedTable, rows: DataFrame) -> None:
    start_time, outcome = time.monotonic(), "failed"
    try:
        table.upsert(rows)
        outcome = "complete"
    finally:
        logger.info(
            "load of %s %s after %.1f s",
            table.name,
            outcome,
            time.monotonic() - start_time,
        )
