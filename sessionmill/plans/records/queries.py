"""Record jobs over a data directory. Jobs that write use scratch space and return their output."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from sessionmill.plans.records import census, storage, typed
from sessionmill.plans.records.kinds import TOKEN_COLUMNS
from sessionmill.sources.datasets import read_dataset
from sessionmill.sources.scratch import new_scratch_path


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw rows from `data_dir`, using `insert_no` as the `arrival` order."""
    return read_dataset(spark, data_dir, "raw_records").withColumnRenamed(
        "insert_no", "arrival"
    )


def load_records(
    spark: SparkSession, data_dir: str, fields: Iterable[str] = typed.FIELDS
) -> DataFrame:
    """Load typed, deduplicated records with the given fields (all by default)."""
    return typed.typed_records(load_raw(spark, data_dir), fields)


def run_analysis(
    analysis: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    *args: object,
) -> DataFrame:
    """Run an analysis on the records in `data_dir`, parsing only its required fields."""
    return analysis(
        typed.get_records_for_analyses(load_raw(spark, data_dir), analysis), *args
    )


def with_insert_no(df: DataFrame) -> DataFrame:
    """Rename `arrival` back to `insert_no`, its name in the source dataset."""
    return df.withColumnRenamed("arrival", "insert_no")


def compact_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table, keeping the latest row per record, including keyless records."""
    compacted_df = with_insert_no(
        storage.compact(load_raw(spark, data_dir), new_scratch_path(spark))
    )
    return compacted_df.select(
        "insert_no", "path", "session_id", "ts_text", "uuid", "copies"
    )


def compact_raw_strict_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest row per declared key, collapsing all keyless records into one."""
    raw_df = load_raw(spark, data_dir)
    compacted_df = with_insert_no(
        storage.compact(raw_df, new_scratch_path(spark), collapse_keyless=True)
    )
    return compacted_df.select(
        "session_id", "ts_text", "uuid", "insert_no", "path", "type", "copies", "files"
    )


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed table, register the `records` view and return its commonly used columns."""
    typed_df = storage.write_typed_table(
        load_raw(spark, data_dir), new_scratch_path(spark)
    )
    lineage_columns = [
        "insert_no",
        "path",
        "project",
        "session_id",
        "uuid",
        "parent_uuid",
    ]
    dimension_columns = [
        "type",
        "subtype",
        "git_branch",
        "version",
        "model",
        "user_name",
        "team",
    ]
    return with_insert_no(typed_df).select(
        *lineage_columns,
        *dimension_columns,
        *TOKEN_COLUMNS,
        "duration_ms",
        "ts",
        "text",
    )


def content_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per content block, with its tool name and arguments."""
    raw_df = load_raw(spark, data_dir)
    return with_insert_no(storage.write_block_table(raw_df, new_scratch_path(spark)))


def json_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and value types that occur in each record type."""
    return census.json_path_census(load_raw(spark, data_dir))


def latest_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the latest raw row for each record without rewriting the table."""
    latest_df = with_insert_no(load_records(spark, data_dir, fields=()))
    return latest_df.select("insert_no", "session_id", "ts_text", "uuid")
