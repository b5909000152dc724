"""Ingest jobs for the scans in a data directory. Jobs that load data use a scratch database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.plans.ingest import fleet, quality, scans, silence
from sessionmill.plans.ingest.raw_table import (
    import_rows,
    classify_merge_actions,
    open_raw_table,
)
from sessionmill.plans.records.queries import load_raw
from sessionmill.sources.datasets import read_dataset, read_datasets
from sessionmill.sources.scratch import create_scratch_database, new_scratch_path
from sessionmill.sources.tables import KeyedTable


def create_empty_raw_table(spark: SparkSession) -> KeyedTable:
    """Create an empty raw table in a scratch database."""
    return open_raw_table(spark, create_scratch_database(spark))


def create_populated_raw_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Create a raw table in a scratch database and import the raw rows from `data_dir`."""
    table = create_empty_raw_table(spark)
    import_rows(table, load_raw(spark, data_dir))
    return table


def read_scanned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log lines of all scans in `data_dir`, including rejected scans."""
    return scans.log_lines(*read_datasets(spark, data_dir, "log_lines", "log_scans"))


def ingest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every scan into a new raw table and return the appended rows."""
    table = create_empty_raw_table(spark)
    scans.load_scans(table, *read_datasets(spark, data_dir, "log_scans", "log_lines"))
    return table.history().select(
        "arrival.scan_id",
        "path",
        "session_id",
        "ts_text",
        "uuid",
        "type",
        "user_name",
        "team",
    )


def ingest_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only new and changed files, and return the load counts for each scanned file."""
    table = create_empty_raw_table(spark)
    datasets = read_datasets(spark, data_dir, "log_scans", "log_files", "log_lines")
    return scans.with_load_counts(scans.load_changed_files(table, *datasets), table)


def ingest_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scans as fleet-wide batches and return totals by machine, user and team."""
    datasets = read_datasets(spark, data_dir, "log_scans", "log_lines")
    return fleet.fleet_totals(
        fleet.replay_fleet(create_empty_raw_table(spark), *datasets)
    )


def merge_scans_into_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scans into the existing records and return each record's merge action."""
    table = create_populated_raw_table(spark, data_dir)
    scans.load_scans(table, *read_datasets(spark, data_dir, "log_scans", "log_lines"))
    output_cols = [
        "session_id",
        "ts_text",
        "uuid",
        "path",
        "type",
        "team",
        "output_tokens",
    ]
    return classify_merge_actions(table.history(), *output_cols)


def manual_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload each machine's current sessions and history, and count rows and sessions per file."""
    table = create_empty_raw_table(spark)
    log_scans, lines = read_datasets(spark, data_dir, "log_scans", "log_lines")
    scans.upload_current_files(table, log_scans, lines)
    file_counts = (
        table.history()
        .groupBy("arrival.scan_id", "path")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.count_distinct(F.nullif("session_id", F.lit(""))).alias("sessions"),
        )
    )
    return file_counts.join(log_scans, "scan_id").select(
        "log_root", "path", "rows_loaded", "sessions"
    )


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan's status with counts of families, files, and loaded and rejected lines."""
    datasets = read_datasets(spark, data_dir, "log_scans", "log_files", "log_lines")
    return quality.build_run_report(*datasets)


def log_file_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each scanned file with its log family, or 'ignored' if the loader skips it."""
    return quality.classify_files(
        *read_datasets(spark, data_dir, "log_scans", "log_files")
    )


def line_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse error, if any, for every non-blank scanned line, including non-log files."""
    checked_lines = quality.with_parse_error(read_dataset(spark, data_dir, "log_lines"))
    return checked_lines.select("scan_id", "path", "line_no", "fault")


def error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each scanned log file against the error budget of 10% unparseable lines."""
    return quality.error_budget(read_scanned_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected lines, flagging those that were valid in a later scan."""
    return quality.quarantine_rejected_lines(
        read_scanned_lines(spark, data_dir), new_scratch_path(spark)
    )


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingestion lag of new records for each machine."""
    datasets = read_datasets(spark, data_dir, "log_scans", "log_lines")
    return quality.ingest_lag(load_raw(spark, data_dir), *datasets)


def silent_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machines with no accepted scan for over 24 hours, along with the reason."""
    return silence.find_silent_machines(read_dataset(spark, data_dir, "log_scans"))


def imported_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a database and raw table, import the existing rows, and count rows per day partition."""
    table = create_populated_raw_table(spark, data_dir)
    reopened_table = open_raw_table(spark, table.database, table.name)
    return (
        reopened_table.history().groupBy("day").agg(F.count("*").alias("stored_rows"))
    )


def appended_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every scan into a new raw table and return the rows exactly as they are stored."""
    table = create_empty_raw_table(spark)
    scans.load_scans(table, *read_datasets(spark, data_dir, "log_scans", "log_lines"))
    return table.history().select(
        "arrival.scan_id", "path", "arrival.line_no", "data", "metadata"
    )
