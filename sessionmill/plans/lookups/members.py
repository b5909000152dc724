"""Extract any record field by JSON path, including fields missing from the typed view."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.functions.json_fields import as_long, as_struct_array, as_text
from sessionmill.functions.times import parse_timestamp
from sessionmill.operators.ranking import latest_per_key
from sessionmill.plans.records.queries import load_raw, with_insert_no
from sessionmill.plans.records.typed import DEDUP_KEY, parse_record_keys


def extract_field_values(
    raw_df: DataFrame, path: str, convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply `convert` to the variant at `path` and return one `value` per deduplicated record."""
    field = F.try_variant_get(F.try_parse_json("data"), path, "variant")
    extracted_df = parse_record_keys(raw_df).withColumn("member", field)
    values_df = extracted_df.withColumn("value", convert(F.col("member")))
    return with_insert_no(
        latest_per_key(values_df, DEDUP_KEY, "arrival").select("arrival", "value")
    )


def member_texts(
    spark: SparkSession, data_dir: str, path: str = "$.message.role"
) -> DataFrame:
    """Extract a field from each record as text, or '' if it is missing."""
    return extract_field_values(load_raw(spark, data_dir), path, as_text)


def member_numbers(
    spark: SparkSession, data_dir: str, path: str = "$.durationMs"
) -> DataFrame:
    """Extract a field from each record as an integer, or 0 if it is missing or invalid."""
    return extract_field_values(
        load_raw(spark, data_dir), path, lambda field: as_long(as_text(field), field)
    )


def member_times(
    spark: SparkSession, data_dir: str, path: str = "$.timestamp"
) -> DataFrame:
    """Extract a field from each record as a timestamp, or null if it is missing or invalid."""
    return extract_field_values(
        load_raw(spark, data_dir), path, lambda field: parse_timestamp(as_text(field))
    )


def member_element_types(
    spark: SparkSession, data_dir: str, path: str = "$.message.content"
) -> DataFrame:
    """Return the comma-separated `type` values of the array at `path`, or null for non-arrays."""

    def join_element_types(field: Column) -> Column:
        return F.array_join(as_struct_array(field, "type: string")["type"], ",", "")

    return extract_field_values(load_raw(spark, data_dir), path, join_element_types)
