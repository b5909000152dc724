"""Helpers for registering databases and external Parquet tables in the Spark catalog."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import SparkSession

from sessionmill.session import get_checkpoint_folder, is_local
from sessionmill.sources.filesystem import escape_glob, has_match, is_within_folder
from sessionmill.sources.outputs import run_number

# A Parquet page is the smallest unit that a reader can read or skip.
PARQUET_OPTIONS = {"parquet.page.row.count.limit": "2000"}


def quote_identifier(*parts: str) -> str:
    """Build a qualified SQL identifier with each part escaped and backtick-quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _location(folder: str) -> str:
    escaped = folder.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def _validate_shared_storage(spark: SparkSession, folder: str) -> None:
    """On a cluster, reject paths in Spark's default warehouse, which is local to the driver."""
    default_warehouse = f"file:{Path.cwd()}/spark-warehouse/"
    if not is_local(spark) and f"{unquote(folder)}/".startswith(default_warehouse):
        raise ValueError(
            "set spark.sql.warehouse.dir to a folder that all executors share"
        )


def create_database(
    spark: SparkSession, database: str, folder: str | None = None
) -> str:
    """Create the database if it is missing, by default in the warehouse; return its location."""
    if not folder:
        _validate_shared_storage(spark, spark.conf.get("spark.sql.warehouse.dir"))
    location_clause = _location(folder) if folder else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {location_clause}"
    )
    return spark.catalog.getDatabase(database).locationUri


def open_database(spark: SparkSession, database: str) -> str:
    """Return a database's location, creating the database in the warehouse only if missing."""
    if not spark.catalog.databaseExists(database):
        return create_database(spark, database)
    location = spark.catalog.getDatabase(database).locationUri
    # The checkpoint directory is shared storage even if the warehouse containing it is not.
    checkpoint_dir = get_checkpoint_folder(spark)
    if not (checkpoint_dir and is_within_folder(spark, location, checkpoint_dir)):
        _validate_shared_storage(spark, location)
    return location


def register_run_table(
    spark: SparkSession,
    database: str,
    prefix: str,
    schema_ddl: str,
    run_dir: str,
    partition_col: str | None = None,
    part: str = "",
) -> str:
    """Register `run_dir`, or its subdirectory `part`, as the table `<prefix>_<run number>`.

    The directory is the source of truth: a table missing from the catalog is recreated, and
    partitions written by other applications are recovered. Returns the qualified table name.
    """
    table_name = quote_identifier(database, f"{prefix}_{run_number(run_dir)}")
    run_dir = f"{run_dir}/{part}".rstrip("/")
    partition_clause = (
        f"PARTITIONED BY ({quote_identifier(partition_col)})" if partition_col else ""
    )
    options = ", ".join(
        f"'{option}' '{value}'" for option, value in PARQUET_OPTIONS.items()
    )
    storage_clause = (
        f"USING parquet OPTIONS ({options}) {partition_clause} {_location(run_dir)}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) {storage_clause}"
    )
    spark.catalog.refreshTable(table_name)
    if partition_col and has_match(spark, f"{escape_glob(run_dir)}/{partition_col}=*"):
        spark.catalog.recoverPartitions(table_name)
    return table_name


def replace_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Atomically create or replace a view."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_identifier(database, name)} AS {query}")
