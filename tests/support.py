"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sessionmill.plans.records.typed import typed_records
from sessionmill.sources.datasets import SCHEMAS

SESSION_FILE = "/logs/projects/shop/s1.jsonl"
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    fields = [column.split() for column in ddl.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is a DDL string or a dataset name in `SCHEMAS`."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_data_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write one Parquet file per dataset to `folder`. Omitted datasets are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_record(
    kind: str, uuid: str, time: str | int | None = "2024-01-08T10:00:00Z", **fields
) -> dict:
    """Build a log record for session s1. `fields` add to or override the defaults."""
    return {"type": kind, "sessionId": "s1", "uuid": uuid, "timestamp": time} | fields


def make_raw_df(spark: SparkSession, *entries: dict | str | tuple) -> DataFrame:
    """Create raw rows in the given order from records, text lines or (path, record or line) pairs."""
    entries_with_paths = [
        entry if isinstance(entry, tuple) else (SESSION_FILE, entry)
        for entry in entries
    ]
    rows = [
        (arrival, path, as_line(data), None)
        for arrival, (path, data) in enumerate(entries_with_paths)
    ]
    return make_df(
        spark, rows, "arrival bigint, path string, data string, metadata string"
    )


def make_records_df(spark: SparkSession, *entries: dict | str | tuple) -> DataFrame:
    return typed_records(make_raw_df(spark, *entries))


def as_line(entry: dict | str) -> str:
    return entry if isinstance(entry, str) else json.dumps(entry)


def write_lines(path: Path, *entries: dict | str, end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(map(as_line, entries)) + end, encoding="utf-8", newline=""
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_column(df: DataFrame, column: str, order_by: str | None = None) -> list:
    return [row[0] for row in df.orderBy(order_by or column).select(column).collect()]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB over the datasets in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered: bool = False
):
    """Assert that the rows are equal as multisets, or as lists if `ordered`.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    row_lists = [
        [tuple(map(_strip_timezone, row)) for row in rows]
        for rows in (actual, expected)
    ]
    if not ordered:
        row_lists = [sorted(rows, key=_sort_key) for rows in row_lists]
    for actual_row, expected_row in zip(*row_lists):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(row_lists[0]) == len(row_lists[1])


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
