"""Full loads of the files under a log root into the raw table."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sessionmill.functions.json_fields import is_blank
from sessionmill.functions.paths import FAMILIES, HISTORY, SESSION, LogFamily
from sessionmill.plans.ingest.quality import error_budget
from sessionmill.plans.ingest.raw_table import open_raw_table, parse_raw_rows
from sessionmill.sources import log_files
from sessionmill.sources.scratch import materialized
from sessionmill.sources.tables import KeyedTable

logger = logging.getLogger(__name__)


@dataclass
class IngestReport:
    """Metrics and failures of an ingest run. `scan_id` is its start time in epoch microseconds."""

    scan_id: int = field(default_factory=lambda: time.time_ns() // 1000)
    families: list[str] = field(default_factory=list)
    lines_loaded: int = 0
    bad_lines: int = 0
    elapsed_sec: float = 0.0
    failed_family: str | None = None
    failed_roots: dict[str, str] = field(default_factory=dict)


class IngestError(RuntimeError):
    """Raised when an ingest run fails. Families listed in the report are not rolled back."""

    def __init__(self, report: IngestReport) -> None:
        super().__init__(f"a pass failed: {report}")
        self.report = report


def validate_metadata(metadata: str) -> None:
    """Raise ValueError unless `metadata` is strict JSON."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        json.loads(metadata, parse_constant=reject_constant)
    except ValueError as error:
        raise ValueError(f"metadata is not valid JSON: {metadata!r}") from error


def ingest_once(
    spark: SparkSession,
    log_root: str,
    database: str,
    table: str = "raw",
    metadata: str = "{}",
    *,
    strict: bool = False,
) -> IngestReport:
    """Load all session, subagent and history files, tagging every record with `metadata`.

    Unparseable lines are counted and dropped. With `strict`, a file that exceeds the error budget
    fails the load of its family.
    """
    validate_metadata(metadata)
    return _run_full_load(
        open_raw_table(spark, database, table), log_root, FAMILIES, metadata, strict
    )


def manual_upload(
    spark: SparkSession, log_root: str, database: str, table: str = "raw"
) -> IngestReport:
    """Load the session and history files once, without metadata and without subagent files."""
    raw = open_raw_table(spark, database, table)
    return _run_full_load(
        raw, log_root, (SESSION, HISTORY), metadata=None, strict=False
    )


def list_families(files: DataFrame) -> list[str]:
    """Return the names of the log families present in `files`, in load order."""
    present_families = {
        row.family for row in files.select("family").distinct().collect()
    }
    return [family.name for family in FAMILIES if family.name in present_families]


@contextmanager
def counted_rows(lines: DataFrame, report: IngestReport) -> Iterator[DataFrame]:
    """Yield the lines as raw rows to be written once, then add the observed metrics to the report.

    Adaptive query execution discards the metrics of an empty shuffle, so rows that may be empty
    must be written without a shuffle.
    """
    input_metrics = Observation()
    output_metrics = Observation()
    line_count = F.count_if(~is_blank(F.col("line"))).alias("lines")
    failed_roots = F.collect_set(
        F.when(F.col("error").isNotNull(), F.col("log_root"))
    ).alias("failed")
    yield parse_raw_rows(
        lines.observe(input_metrics, line_count, failed_roots)
    ).observe(output_metrics, F.count("*").alias("lines"))
    report.lines_loaded += output_metrics.get["lines"]
    report.bad_lines += input_metrics.get["lines"] - output_metrics.get["lines"]
    report.failed_roots |= dict.fromkeys(
        input_metrics.get["failed"], "a listed file could not be read"
    )


@contextmanager
def logged_pass(raw: KeyedTable) -> Iterator[IngestReport]:
    """Yield a report for a new ingest run and log it on exit. Wrap any failure in IngestError."""
    report = IngestReport()
    start_time = time.monotonic()
    level, outcome = logging.ERROR, "failed"
    try:
        yield report
        level, outcome = (
            logging.WARNING if report.failed_roots else logging.INFO
        ), "complete"
    except Exception as error:
        raise IngestError(report) from error
    finally:
        report.elapsed_sec = round(time.monotonic() - start_time, 3)
        logger.log(level, "%s: pass %s: %s", raw.name, outcome, report)


def _run_full_load(
    raw: KeyedTable,
    log_root: str,
    families: Sequence[LogFamily],
    metadata: str | None,
    strict: bool,
) -> IngestReport:
    logs = log_files.list_logs(
        log_files.create_single_root_df(raw.spark, log_root, metadata)
    )
    with logged_pass(raw) as report, materialized(
        log_files.fail_on_error(logs)
    ) as listing:
        files = listing.withColumn("scan_id", F.lit(report.scan_id))
        for name in list_families(
            files.filter(F.col("family").isin([name for name, _ in families]))
        ):
            report.failed_family = name
            lines = log_files.read_lines(files.filter(F.col("family") == name))
            _append_lines(raw, log_files.fail_on_error(lines), report, strict)
            report.families.append(name)
        report.failed_family = None
    return report


def _append_lines(
    raw: KeyedTable, lines: DataFrame, report: IngestReport, strict: bool
) -> None:
    if strict and (
        worst_file := error_budget(lines)
        .filter("over_budget")
        .sort(F.desc("bad"))
        .first()
    ):
        raise ValueError(
            f"{worst_file.bad} of {worst_file.lines} lines are unreadable in {worst_file.path}"
        )
    if parse_raw_rows(lines, fields=()).isEmpty():
        report.bad_lines += lines.filter(~is_blank(F.col("line"))).count()
    else:
        with counted_rows(lines, report) as rows:
            raw.upsert(rows)
