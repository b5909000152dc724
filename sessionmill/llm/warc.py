"""Read and write deduplicated WARC archives, storing duplicate payloads as revisit records.

Only headers are shuffled to find duplicate payloads. A capture is a row of `page_id`, `url`,
`payload` (bytes), `date` (ISO 8601 string), HTTP `status` and `content_type`.

A null payload is written as empty, a null ID or URL is omitted from the record and reads back as
null, and a null date defaults to the write time. Payloads are never truncated. Among captures with
the same payload, the one with the largest ID, then URL and date, becomes the response; rows that
tie on all of these are each written as an identical record. Empty input produces no records. Other
columns are ignored, regardless of their names.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionmill.llm import warc_format
from sessionmill.llm.bloom import bloom_join
from sessionmill.llm.warc_format import format_record, parse_archive
from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.ranking import first_per_key
from sessionmill.operators.shipping import register_pickle_by_value
from sessionmill.sources import filesystem

register_pickle_by_value(__name__)
register_pickle_by_value(warc_format.__name__)

RECORD_COLUMNS = (
    "page_id bigint, url string, date string, status string, content_type string, "
    "record_type string, record_id string, payload_digest string, payload binary"
)
_BATCH_BYTES = 2**22


def html_to_captures(pages: DataFrame) -> DataFrame:
    """Convert rows of `page_id`, `url` and `html` to the capture schema."""
    return pages.select(
        "page_id",
        "url",
        F.col("html").cast("binary").alias("payload"),
        F.lit(None).cast("string").alias("date"),
        F.lit("200 OK").alias("status"),
        F.lit("text/html; charset=utf-8").alias("content_type"),
    )


def write_archives(
    captures: DataFrame,
    output_dir: str,
    min_bytes: int = 1000,
    records_per_file: int = 50_000,
) -> None:
    """Write one record per capture, with regenerated headers, to a new directory of `*.warc.gz`.

    Payloads under `min_bytes` are not deduplicated, as revisit headers would offset most savings.
    """
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    defaults = {"payload": b"", "date": now, "status": "200 OK"}
    filled_cols = [
        F.coalesce(name, F.lit(value)).alias(name) for name, value in defaults.items()
    ]
    records = (
        captures.select("page_id", "url", "content_type", *filled_cols)
        .withColumns(
            {"payload_digest": F.sha1("payload"), "payload_bytes": F.length("payload")}
        )
        .withColumn("record_id", _record_id("page_id", "url", "date", "payload_digest"))
    )
    header = F.struct("page_id", "url", "date", "record_id")
    originals = (
        records.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max(header).alias("original"), F.count("*").alias("captures"))
        .where(F.col("captures") > 1)
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    deduplicated = bloom_join(
        records, originals.drop("captures"), "payload_digest"
    ).withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(is_revisit, None).otherwise(F.col("payload")),
        }
    )
    # Spark's text writer commits each file once on any storage backend and leaves bytes unchanged.
    # It requires a line separator, so use that to supply each gzip member's trailing zero byte.
    gzip_members = deduplicated.mapInArrow(_gzip_members, "member binary")
    writer = gzip_members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    filesystem.change_suffixes(captures.sparkSession, output_dir, ".txt", ".warc.gz")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records from a directory's `*.warc` and `*.warc.gz` files.

    A response's `payload_digest` is the hex SHA-1 of the bytes read. A revisit takes its digest
    from its header and has a null `payload`. Each task holds one raw file in memory at a time. A
    corrupt file fails the job with an error that includes its path.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_COLUMNS))

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_struct_array()):
            try:
                for records in _batch_by_size(parse_archive(file["content"].as_py())):
                    yield pa.RecordBatch.from_pylist(records, schema)
            except ValueError as error:
                raise ValueError(f"cannot read {file['path']}: {error}") from error

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(filesystem.escape_glob(input_dir), recursiveFileLookup=True)
    return files.select("path", "content").mapInArrow(parse_files, RECORD_COLUMNS)


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Join each revisit to the response with the same digest, preferring the largest `page_id`.

    Revisits get that response's `page_id` as `refers_to`, and its values for `inherited_cols`,
    such as `payload`. If no response matches, these are null and `resolved` is false.
    """
    is_response = F.col("record_type") == "response"
    responses = records.where(is_response)
    originals = first_per_key(responses, ["payload_digest"], F.desc("page_id")).select(
        "payload_digest", F.struct("page_id", *inherited_cols).alias("resolved")
    )
    revisits = records.where(~is_response).drop("resolved")
    original = F.col("resolved")
    revisits = skew_join_aggregate(
        revisits, originals, ["payload_digest"], "left"
    ).withColumns(
        {name: original[name] for name in inherited_cols}
        | {"refers_to": original.page_id, "resolved": original.isNotNull()}
    )
    responses = responses.withColumns(
        {"refers_to": F.lit(None), "resolved": F.lit(True)}
    )
    return responses.unionByName(revisits)


def deduplicate_archives(
    spark: SparkSession, input_dir: str, output_dir: str, min_bytes: int = 1000
) -> None:
    """Deduplicate payloads across a directory of archives (e.g. several crawls) into a new one."""
    records = resolve_revisits(read_archives(spark, input_dir), "payload")
    unresolved_error = F.raise_error(
        F.format_string("no response for the revisit %s", "record_id")
    )
    payload = F.when(F.col("resolved"), F.col("payload")).otherwise(unresolved_error)
    write_archives(records.withColumn("payload", payload), output_dir, min_bytes)


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same IDs."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    uuid_pattern = "(.{8})(.{4}).(...).(...)(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gzip each record separately so readers can seek to it, omitting the trailing zero byte."""

    def compress(capture: dict) -> bytes:
        member = gzip.compress(format_record(capture), compresslevel=4, mtime=0)
        # The last byte is the high byte of the uncompressed size, which can be nonzero from 16 MiB
        # up. In that case, append an empty gzip member so the output still ends in zero.
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    for batch in batches:
        yield pa.record_batch(
            {"member": pa.array(map(compress, batch.to_pylist()), pa.binary())}
        )


def _batch_by_size(records: Iterator[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["payload"] or b"") + 2**10
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
