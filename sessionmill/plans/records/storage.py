"""Jobs that write the log as compacted, typed and content block tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.json_fields import parse_object
from sessionmill.plans.records.kinds import tool_arguments
from sessionmill.plans.records.typed import (
    DECLARED_KEY,
    DEDUP_KEY,
    requires_fields,
    typed_copies,
    typed_records,
)
from sessionmill.sources import catalog
from sessionmill.sources.outputs import get_current_run, publish


def deduplicate_raw_rows(
    raw_df: DataFrame, *, collapse_keyless: bool = False
) -> DataFrame:
    """Return the latest full raw row per record, with its key, `type`, `day` and `copies` count.

    With `collapse_keyless`, deduplicate on the declared key only, so all keyless records collapse
    into one. An extra `files` column then counts the distinct source paths for each key.
    """
    row = F.struct("path", "data", "metadata", "type", "day")
    parsed_df = typed_copies(raw_df, ["type"]).withColumn("row", row)
    latest_aggs = [
        F.max("arrival").alias("arrival"),
        F.max_by("row", "arrival").alias("row"),
    ]
    copy_count = F.count("*").alias("copies")
    if collapse_keyless:
        per_file_df = parsed_df.groupBy(*DECLARED_KEY, "path").agg(
            *latest_aggs, copy_count
        )
        deduplicated_df = per_file_df.groupBy(*DECLARED_KEY).agg(
            *latest_aggs, F.sum("copies").alias("copies"), F.count("*").alias("files")
        )
    else:
        deduplicated_df = parsed_df.groupBy(*DEDUP_KEY).agg(*latest_aggs, copy_count)
    return deduplicated_df.select("*", "row.*").drop("row")


def compact(
    raw_df: DataFrame, output_dir: str, *, collapse_keyless: bool = False
) -> DataFrame:
    """Publish the deduplicated raw rows. The output is itself a valid raw table."""
    return publish(
        deduplicate_raw_rows(raw_df, collapse_keyless=collapse_keyless), output_dir
    )


def write_typed_table(
    raw_df: DataFrame, output_dir: str, database: str | None = None
) -> DataFrame:
    """Publish typed records and register the `records` view, in `database` or as a temp view.

    Downstream jobs avoid JSON parsing and the deduplication shuffle. The table is partitioned by
    day and sorted by type, so filters on either column skip most of the data.
    """
    records = typed_records(raw_df).drop("data", "blocks")
    sorted_df = records.hint("rebalance", "day").sortWithinPartitions("day", "type")
    published_df = publish(sorted_df, output_dir, partition="day")
    if database is None:
        published_df.createOrReplaceTempView("records")
    else:
        spark = raw_df.sparkSession
        schema_ddl = published_df.schema.toDDL()
        catalog.open_database(spark, database)
        run_dir = get_current_run(spark, output_dir)
        table = catalog.register_run_table(
            spark, database, "records", schema_ddl, run_dir, "day"
        )
        catalog.replace_view(spark, database, "records", f"SELECT * FROM {table}")
    return published_df


def get_unparseable_rows(raw_df: DataFrame) -> DataFrame:
    """Return rows excluded from the typed view: not a JSON object, or over 1,000 levels deep."""
    return raw_df.filter(parse_object(F.col("data"), "type: string").isNull())


@requires_fields("type", "blocks")
def content_blocks(records: DataFrame) -> DataFrame:
    """Explode each record's content array into one row per block, with a zero-based `pos`."""
    block = F.col("block")
    return records.select(
        "arrival", "session_id", "type", F.posexplode("blocks").alias("pos", "block")
    ).select(
        "arrival",
        "pos",
        "session_id",
        F.col("type").alias("record_type"),
        F.coalesce(block["type"], F.lit("")).alias("block_type"),
        *tool_arguments(block),
    )


def write_block_table(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish the content blocks of the deduplicated records."""
    return publish(
        content_blocks(typed_records(raw_df, content_blocks.fields)), output_dir
    )
