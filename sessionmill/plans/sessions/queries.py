"""Entry points that run the session jobs on a data directory, writing to scratch space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.plans.ingest import bans, scans
from sessionmill.plans.ingest.queries import create_empty_raw_table
from sessionmill.plans.ingest.raw_table import import_rows
from sessionmill.plans.labelling.queries import load_labels
from sessionmill.plans.records.queries import load_raw, run_analysis
from sessionmill.plans.sessions import browsing, sharing
from sessionmill.sources.datasets import read_datasets
from sessionmill.sources.outputs import publish
from sessionmill.sources.scratch import new_scratch_path


def session_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the session index with time spans, counts, first questions and flags."""
    index = run_analysis(
        browsing.session_index, spark, data_dir, load_labels(spark, data_dir)
    )
    return publish(index, new_scratch_path(spark))


def session_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every session's messages, numbered in reading order."""
    return run_analysis(
        browsing.write_transcripts, spark, data_dir, new_scratch_path(spark)
    )


def search_sessions(
    spark: SparkSession, data_dir: str, phrase: str = "roll back"
) -> DataFrame:
    """Return the sessions whose messages contain `phrase`."""
    return browsing.search_sessions(load_raw(spark, data_dir), phrase)


def flagged_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sessions that are flagged, with reason, owner and project."""
    return run_analysis(
        browsing.flagged_sessions, spark, data_dir, load_labels(spark, data_dir)
    )


def export_shareable_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sessions that are safe to share and return every session's export decision."""
    labels = load_labels(spark, data_dir)
    folder = new_scratch_path(spark)
    return sharing.export_shareable_sessions(load_raw(spark, data_dir), labels, folder)


def erase_sensitive_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete sensitive sessions from the raw table and exclude them when loading the scans.

    Returns per-file counts of `erased` rows, `blocked` lines and rows `remaining` in the table.
    """
    table = create_empty_raw_table(spark)
    existing_rows = load_raw(spark, data_dir)
    import_rows(table, existing_rows, keep_unreadable=True)
    labels = load_labels(spark, data_dir)
    scan_datasets = read_datasets(spark, data_dir, "log_scans", "log_lines")
    # Load after banning but before deleting: a scan may contain a stored history entry's prompt.
    bans.BanList(table).add_sessions(labels.filter(F.col("sensitive_info")))
    scans.load_scans(table, *scan_datasets)
    bans.erase_sensitive_sessions(table, labels)

    retained_rows = table.history().select(
        "path", F.col("arrival.scan_id").isNotNull(), F.lit(True)
    )
    tagged_rows = (
        retained_rows.toDF("path", "scanned", "kept")
        .union(existing_rows.select("path", F.lit(False), F.lit(False)))
        .union(
            scans.parse_loadable_keys(*scan_datasets).select(
                "path", F.lit(True), F.lit(False)
            )
        )
    )

    def count_dropped(source_filter: Column) -> Column:
        return F.count_if(source_filter & ~F.col("kept")) - F.count_if(
            source_filter & F.col("kept")
        )

    return tagged_rows.groupBy("path").agg(
        count_dropped(~F.col("scanned")).alias("erased"),
        count_dropped(F.col("scanned")).alias("blocked"),
        F.count_if("kept").alias("remaining"),
    )
