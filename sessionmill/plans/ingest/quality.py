"""Data quality checks for ingestion: load counts per scan, rejected lines and ingestion lag."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.json_fields import is_blank, is_json, starts_with_brace
from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.ranking import first_per_key
from sessionmill.plans.ingest.scans import (
    filter_accepted_scans,
    is_accepted,
    parse_loadable_keys,
    log_files,
    log_lines,
    with_family,
)
from sessionmill.plans.records.kinds import has_timestamp
from sessionmill.plans.records.typed import DECLARED_KEY, parse_record_keys
from sessionmill.sources.outputs import publish
from sessionmill.sources.scratch import materialize

# Maximum fraction of unparseable lines per file, and the expected interval between scans.
MAX_ERROR_RATE = Fraction(1, 10)
SCAN_INTERVAL_SEC = 600


def with_parse_error(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add a `fault` column: 'malformed', 'not_object', or null if valid."""
    line = F.col("line")
    parse_error = F.when(~is_json(line), "malformed").when(
        ~starts_with_brace(line), "not_object"
    )
    return lines.filter(~is_blank(line)).withColumn("fault", parse_error)


def error_budget(
    lines: DataFrame, max_error_rate: Fraction = MAX_ERROR_RATE
) -> DataFrame:
    """Count total and bad lines per scan and file, flagging files that exceed `max_error_rate`."""
    lines_by_file = with_parse_error(lines).groupBy("scan_id", "path")
    counts = lines_by_file.agg(
        F.count("*").alias("lines"), F.count("fault").alias("bad")
    )
    is_over_budget = (
        F.col("bad") * max_error_rate.denominator
        > F.col("lines") * max_error_rate.numerator
    )
    return counts.withColumn("over_budget", is_over_budget)


def classify_files(scans: DataFrame, files: DataFrame) -> DataFrame:
    """Label each scanned file with its log family, or 'ignored' if the loader skips it."""
    families = with_family(files, scans).select("scan_id", "path", "family")
    return families.fillna({"family": "ignored"})


def build_run_report(scans: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each scan's status ('loaded' or 'rejected') and its family, file and line counts."""
    accepted_scans = filter_accepted_scans(scans)
    file_counts = (
        log_files(files, accepted_scans)
        .groupBy("scan_id")
        .agg(
            F.size(F.collect_set("family")).alias("families"),
            F.count("*").alias("files"),
        )
    )
    line_counts = (
        with_parse_error(log_lines(lines, accepted_scans))
        .groupBy("scan_id")
        .agg(F.count("*").alias("lines"), F.count("fault").alias("bad_lines"))
        .select(
            "scan_id",
            (F.col("lines") - F.col("bad_lines")).alias("lines_loaded"),
            "bad_lines",
        )
    )
    status = F.when(is_accepted(), "loaded").otherwise("rejected").alias("status")
    report = scans.select("scan_id", status).join(file_counts, "scan_id", "left")
    return report.join(line_counts, "scan_id", "left").fillna(0)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their `reason`.

    `repaired` flags lines that were valid in a later scan, meaning they were first read mid-write.
    """
    is_rejected = F.col("reason").isNotNull()
    checked_lines = materialize(
        with_parse_error(lines)
        .withColumnRenamed("fault", "reason")
        .withColumn("line", F.when(is_rejected, F.col("line")))
        .select("scan_id", "path", "line_no", "line", "reason")
    )
    join_keys = ["path", "line_no"]
    last_valid_scans = (
        checked_lines.filter(~is_rejected)
        .groupBy(*join_keys)
        .agg(F.max("scan_id").alias("last_whole"))
    )
    is_repaired = (
        (F.col("last_whole") > F.col("scan_id")).eqNullSafe(True).alias("repaired")
    )
    rejected = skew_join_aggregate(
        checked_lines.filter(is_rejected), last_valid_scans, join_keys, "left"
    )
    return rejected.select(*checked_lines.columns, is_repaired)


def quarantine_rejected_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Publish the rejected lines as a table in `output_dir`."""
    return publish(rejected_lines(lines), output_dir)


def ingest_lag(
    raw: DataFrame,
    scans: DataFrame,
    lines: DataFrame,
    late_after_sec: float = SCAN_INTERVAL_SEC,
) -> DataFrame:
    """Compute per-machine lag from event time to first scan, for records not already in `raw`."""
    lag_us = F.unix_micros("started_at") - F.unix_micros("ts")
    loadable_rows = parse_loadable_keys(scans, lines).filter(has_timestamp())
    scanned_keys = loadable_rows.select(
        *DECLARED_KEY, "arrival", "log_root", lag_us.alias("lag_us")
    )
    stored_keys = parse_record_keys(raw).select(*DECLARED_KEY)
    all_keys = scanned_keys.unionByName(stored_keys, allowMissingColumns=True)
    # Stored keys have a null `arrival` and sort first, so all their scanned duplicates are dropped.
    first_seen = first_per_key(all_keys, DECLARED_KEY, F.asc_nulls_first("arrival"))
    return (
        first_seen.filter(F.col("arrival").isNotNull())
        .groupBy("log_root")
        .agg(
            F.count("*").alias("records"),
            (F.avg("lag_us") / 1e6).alias("avg_lag_sec"),
            (F.max("lag_us") / 1e6).alias("max_lag_sec"),
            F.count_if(F.col("lag_us") > late_after_sec * 1e6).alias("late_records"),
        )
    )
