"""Continuous ingestion into the raw table. Retrying an interrupted load is idempotent."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sessionmill.plans.ingest.fleet import NEW_AND_CHANGED, ingest_changed, ingest_fleet
from sessionmill.plans.ingest.loader import validate_metadata
from sessionmill.plans.ingest.raw_table import open_raw_table
from sessionmill.plans.ingest.scans import load_scans
from sessionmill.sources.tables import KeyedTable
from sessionmill.streaming.runner import Schedule, run_foreach_batch


def watch_fleet(
    raw_table: KeyedTable,
    read_roots: Callable[[], DataFrame],
    schedule: Schedule | None = None,
) -> None:
    """Ingest new and changed files under multiple roots, by default every ten minutes.

    The table of `log_root` and `metadata` is re-read on each trigger, so machines can be added or
    removed. A rejected or failed root is logged and does not block the others.
    """
    _run_on_schedule(raw_table, lambda: ingest_fleet(raw_table, read_roots()), schedule)


def watch_logs(
    spark: SparkSession,
    log_root: str,
    database: str,
    table: str = "raw",
    metadata: str = "{}",
    schedule: Schedule | None = None,
    actions: Sequence[str] = NEW_AND_CHANGED,
) -> None:
    """Poll one root and ingest new and changed files. A second watcher on a table is rejected."""
    validate_metadata(metadata)

    def load() -> None:
        ingest_changed(spark, log_root, database, table, metadata, actions)

    _run_on_schedule(open_raw_table(spark, database, table), load, schedule)


def stream_finished_logs(
    spark: SparkSession,
    log_root: str,
    database: str,
    table: str = "raw",
    metadata: str = "{}",
    schedule: Schedule | None = None,
) -> None:
    """Ingest each file once, for archives that receive logs after their sessions have ended."""
    watch_logs(spark, log_root, database, table, metadata, schedule, actions=["new"])


def stream_scans(
    raw_table: KeyedTable,
    lines: DataFrame,
    read_scans: Callable[[], DataFrame],
    schedule: Schedule | None = None,
) -> None:
    """Ingest a stream of scanned lines, which may arrive out of order.

    Scans are re-read for each batch; a collector must deliver a scan's row before its lines.
    """
    run_foreach_batch(
        raw_table,
        lines,
        lambda batch_df, _: load_scans(raw_table, read_scans(), batch_df),
        schedule,
        name="scans",
    )


def _run_on_schedule(
    raw_table: KeyedTable, load_fn: Callable[[], object], schedule: Schedule | None
) -> None:
    """Run `load_fn` once or on a rate stream trigger, as Spark's file source never re-reads."""
    if schedule and schedule.once:
        load_fn()
    else:
        reader = raw_table.spark.readStream.format("rate-micro-batch")
        trigger_df = reader.load(rowsPerBatch=1, numPartitions=1)
        run_foreach_batch(
            raw_table, trigger_df, lambda *_: load_fn(), schedule, name="watch"
        )
