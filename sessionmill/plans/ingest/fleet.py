"""Incremental ingestion into one raw table from many machines, each with its own metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionmill.operators.ordered import RunningTotal, with_window_columns
from sessionmill.plans.ingest import file_state, scans
from sessionmill.plans.ingest.loader import (
    IngestError,
    IngestReport,
    validate_metadata,
    counted_rows,
    list_families,
    logged_pass,
)
from sessionmill.plans.ingest.raw_table import (
    open_raw_table,
    parse_raw_rows,
    upsert_changed_rows,
)
from sessionmill.sources import log_files
from sessionmill.sources.scratch import materialize, materialized
from sessionmill.sources.tables import KeyedTable

NEW_AND_CHANGED = ("new", "changed")


def ingest_fleet(
    raw_table: KeyedTable, roots: DataFrame, actions: Sequence[str] = NEW_AND_CHANGED
) -> IngestReport:
    """Load new and changed files under each `log_root`, tagged with that root's `metadata`.

    A file is read in full if its modification time, size or metadata changed since the last run, but
    only new or changed records are upserted. A root with invalid metadata or unreadable files is
    reported in `failed_roots` and retried on the next run; the other roots are still processed.
    """
    state = file_state.open_file_state(raw_table)
    with logged_pass(raw_table) as report, materialized(
        _validate_roots(roots)
    ) as checked_roots:
        valid_roots = checked_roots.filter(F.col("error").isNull()).drop("error")
        with materialized(log_files.list_logs(valid_roots)) as listing:
            for df in (checked_roots, listing):
                errors = (
                    df.dropna(subset="error").groupBy("log_root").agg(F.min("error"))
                )
                report.failed_roots |= dict(errors.collect())
            listed_files, listed_roots = (
                _exclude_failed_roots(df, report) for df in (listing, valid_roots)
            )
            file_actions = file_state.compare_with_state(
                listed_files, listed_roots, report.scan_id, state
            )
            with materialized(
                file_actions.filter(F.col("action") != "unchanged")
            ) as changes:
                _load_files(
                    raw_table, changes.filter(F.col("action").isin(*actions)), report
                )
                file_state.update_file_state(
                    state, _exclude_failed_roots(changes, report)
                )
    return report


def ingest_changed(
    spark: SparkSession,
    log_root: str,
    database: str,
    table: str = "raw",
    metadata: str = "{}",
    actions: Sequence[str] = NEW_AND_CHANGED,
) -> IngestReport:
    """Incrementally load a single root, raising IngestError if it fails."""
    validate_metadata(metadata)
    raw_table = open_raw_table(spark, database, table)
    report = ingest_fleet(
        raw_table, log_files.create_single_root_df(spark, log_root, metadata), actions
    )
    if report.failed_roots:
        raise IngestError(report)
    return report


def replay_fleet(
    raw_table: KeyedTable, delivered_scans: DataFrame, lines: DataFrame
) -> DataFrame:
    """Replay delivered scans in batches, where batch n contains the n-th scan of every root.

    Returns the table's current records, each with its source `log_root`.
    """
    scan_number = F.row_number().over(Window.partitionBy("log_root").orderBy("scan_id"))
    accepted_scans = scans.filter_accepted_scans(
        delivered_scans.withColumn("nth", scan_number)
    )
    order_cols = [F.col("nth"), F.col("scan_id")]
    ordered_scans = materialize(
        with_window_columns(accepted_scans, [], order_cols, turn=RunningTotal(F.lit(1)))
    )
    for (batch_number,) in (
        ordered_scans.select("nth").distinct().orderBy("nth").collect()
    ):
        batch_lines = scans.log_lines(
            lines, ordered_scans.filter(F.col("nth") == batch_number)
        )
        upsert_changed_rows(
            raw_table, parse_raw_rows(batch_lines.withColumn("scan_id", F.col("turn")))
        )
    root_lookup = ordered_scans.select("turn", "log_root")
    return (
        raw_table.current()
        .join(root_lookup, F.col("arrival.scan_id") == F.col("turn"))
        .drop("turn")
    )


def fleet_totals(records: DataFrame) -> DataFrame:
    """Aggregate record, file, session and token counts and latest time by root, user and team."""
    return records.groupBy("log_root", "user_name", "team").agg(
        F.count("*").alias("records"),
        F.count_distinct("path").alias("files"),
        F.count_distinct(F.nullif("session_id", F.lit(""))).alias("sessions"),
        F.sum("output_tokens").alias("output_tokens"),
        F.max("ts").alias("last_ts"),
    )


def _validate_roots(roots: DataFrame) -> DataFrame:
    """Return one row per root with its `metadata`, and an `error` if it fails validation."""
    root_metadata = roots.select("log_root", "metadata").fillna({"metadata": "{}"})
    distinct_roots = root_metadata.groupBy("log_root").agg(
        F.min("metadata").alias("metadata"), F.max("metadata").alias("other")
    )
    error = (
        F.when(F.coalesce("log_root", F.lit("")) == "", "the root is not named")
        .when(
            F.col("metadata") != F.col("other"),
            "the root is listed with different metadata",
        )
        .when(~scans.is_accepted(), "metadata is not valid JSON")
    )
    return distinct_roots.select("log_root", "metadata", error.alias("error"))


def _exclude_failed_roots(df: DataFrame, report: IngestReport) -> DataFrame:
    return df.filter(~F.col("log_root").isin(*filter(None, report.failed_roots)))


def _load_files(raw_table: KeyedTable, files: DataFrame, report: IngestReport) -> None:
    if families := list_families(files):
        with counted_rows(log_files.read_lines(files), report) as rows:
            upsert_changed_rows(raw_table, rows)
        report.families += families
