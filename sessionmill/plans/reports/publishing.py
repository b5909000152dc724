"""Publishes all standard reports together, from one state of the log."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionmill.plans.records.typed import get_records_for_analyses
from sessionmill.plans.reports.standard import REPORTS
from sessionmill.sources import catalog
from sessionmill.sources.filesystem import escape_glob
from sessionmill.sources.outputs import new_run, read_published
from sessionmill.sources.scratch import materialize


def refresh_reports(
    raw: DataFrame, folder: str, database: str | None = None, concurrency: int = 8
) -> DataFrame:
    """Write one table per report under `folder`; return each `report` with its `row_count`.

    The log is parsed and deduplicated once, and every report reads that snapshot. For SQL each is
    named `report_<name>`, in `database` or else in this session. The names keep showing the
    previous reports until all the new ones are written.
    """
    spark = raw.sparkSession
    declared = {
        name for report in REPORTS for name in (*report.fields, *report.narrowed)
    }
    # The reports read tool calls only through their narrowed columns.
    columns = ["session_id", "path", "ts", "day", *sorted(declared - {"tool_calls"})]
    records = materialize(
        get_records_for_analyses(raw, *REPORTS)
        .select(columns)
        .sortWithinPartitions("type")
    )
    if database:
        catalog.open_database(spark, database)

    def write(report: Callable[[DataFrame], DataFrame]) -> tuple[str, StructType]:
        rows = report(records)
        rows.write.parquet(f"{run}/report={report.__name__}")
        return report.__name__, rows.schema

    def announce(report: str, schema: StructType) -> None:
        name = f"report_{report}"
        part = f"report={report}"
        if database:
            table = catalog.register_run_table(
                spark, database, name, schema.toDDL(), run, part=part
            )
            catalog.replace_view(spark, database, name, f"SELECT * FROM {table}")
        else:
            rows = spark.read.schema(schema).parquet(escape_glob(f"{run}/{part}"))
            rows.createOrReplaceTempView(name)

    with ThreadPoolExecutor(concurrency) as pool:
        with new_run(spark, folder) as run:
            writes = [
                pool.submit(inheritable_thread_target(spark)(write), one)
                for one in REPORTS
            ]
            written = dict(pending.result() for pending in writes)
        list(pool.map(announce, written, written.values()))
    return _row_counts(spark, run)


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One report as last published under `folder`."""
    return read_published(spark, folder, f"report={name}")


def _row_counts(spark: SparkSession, run: str) -> DataFrame:
    written = spark.read.schema("report string").parquet(escape_glob(run))
    names = F.explode(F.lit([report.__name__ for report in REPORTS])).alias("report")
    rows = written.withColumn("rows", F.lit(1)).union(
        spark.range(1).select(names, F.lit(0))
    )
    return rows.groupBy("report").agg(F.sum("rows").alias("row_count"))
