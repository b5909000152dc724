"""Incrementally refresh the daily activity report, recomputing only the days a load affects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.plans.ingest.scans import load_scans, parse_loadable_keys
from sessionmill.plans.records.typed import typed_records
from sessionmill.plans.reports.standard import aggregate_activity, daily_activity
from sessionmill.sources.scratch import materialize
from sessionmill.sources.tables import KeyedTable, TableSpec

DAILY_ACTIVITY = TableSpec(
    columns=(
        "day date, user_msgs bigint, assistant_msgs bigint, sessions bigint, "
        "output_tokens bigint, revision bigint"
    ),
    key=("day",),
    present="sessions > 0",
)


def open_daily_report(
    raw_table: KeyedTable, name: str = "daily_activity"
) -> KeyedTable:
    """Open the report table in the raw table's database, fully backfilling it if it is new."""
    report_table = KeyedTable(raw_table.spark, raw_table.database, name, DAILY_ACTIVITY)
    if report_table.history().isEmpty():
        report_table.upsert_revision(_compute_daily_activity(raw_table.history()), 0)
    return report_table


def refresh_daily_report(
    report_table: KeyedTable, raw_table: KeyedTable, scans: DataFrame, lines: DataFrame
) -> int:
    """Load the scans, upsert the affected days into the report and return the new revision.

    Duplicates of a record share a daily partition, so only the affected partitions are read. Days
    with no remaining messages are removed. If a refresh is interrupted, retry with the same scans.
    """
    load_scans(raw_table, scans, lines)
    affected_days_df = materialize(
        parse_loadable_keys(scans, lines).select("day").distinct()
    )
    # Collect just one value per table partition; the literal values enable partition pruning.
    days = [row.day for row in affected_days_df.collect()]
    recomputed_df = _compute_daily_activity(
        raw_table.history().filter(raw_table.in_partitions(days))
    )
    updates_df = affected_days_df.toDF("touched").join(
        recomputed_df, F.col("touched").eqNullSafe(F.col("day")), "left"
    )
    return report_table.upsert_revision(
        updates_df.withColumn("day", F.col("touched")).fillna(0)
    )


def _compute_daily_activity(raw_df: DataFrame) -> DataFrame:
    return aggregate_activity(typed_records(raw_df, daily_activity.fields), "day")
