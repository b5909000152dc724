"""List and read the JSONL logs under log roots. Both run on executors and accept any file name.

A root is one machine's log folder. It may contain `*` to match many machines in one job, as in
`s3a://logs/*/agent`; every other character is literal. A missing root is treated as empty.

An unreadable root or file produces a row with `error` set instead of its files or lines.
Use `fail_on_error` to fail the job on such rows.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionmill.functions.paths import (
    FAMILIES,
    HISTORY,
    PROJECT_FOLDERS,
    LogFamily,
    get_log_family,
)
from sessionmill.operators.shipping import register_pickle_by_value
from sessionmill.session import configure
from sessionmill.sources.filesystem import get_working_folder
from sessionmill.sources.stores import Store, StoreCache, split_location

register_pickle_by_value(__name__)

# Files are read in blocks of this size, so larger files are split across tasks.
BLOCK_BYTES = 2**24
_BATCH_ROWS = 10_000
_ENTRY_SCHEMA = "store string, machine string, path string, modified_ms bigint, size_bytes bigint, error string"
_MACHINE_GLOBS = [PROJECT_FOLDERS.split("/"), [HISTORY.glob]]
_PROJECT_GLOBS = [
    family.glob.split("/")[2:] for family in FAMILIES if family != HISTORY
]


def create_single_root_df(
    spark: SparkSession, log_root: str, metadata: str | None = None
) -> DataFrame:
    """Create a single-row DataFrame of `log_root` and `metadata`."""
    columns = [
        F.lit(log_root).alias("log_root"),
        F.lit(metadata).cast("string").alias("metadata"),
    ]
    return configure(spark).range(1, numPartitions=1).select(*columns)


def list_logs(roots: DataFrame) -> DataFrame:
    """List each root's log files with `store`, `path`, `family`, `modified_at` and `size_bytes`.

    Listing is distributed across the cluster, first by machine and then by project folder.
    """

    def make_finder(
        patterns: list[list[str]],
    ) -> Callable[[Store, dict], Iterator[FileInfo]]:
        return lambda store, entry: (
            file_info
            for segments in patterns
            for file_info in store.find(entry["path"], segments)
        )

    entries_df = _expand_folders(
        _expand_folders(_expand_roots(roots), make_finder(_MACHINE_GLOBS)),
        make_finder(_PROJECT_GLOBS),
    )
    family = F.when(
        F.col("size_bytes").isNotNull(), get_log_family(F.col("path"), F.col("machine"))
    )
    derived_cols = {"family": family, "modified_at": F.timestamp_millis("modified_ms")}
    logs_df = entries_df.withColumns(derived_cols).dropna(
        how="all", subset=["family", "error"]
    )
    return logs_df.drop("machine", "modified_ms")


def fail_on_error(rows: DataFrame) -> DataFrame:
    """Return `rows` with a lazy check that fails the job on the first non-null `error`."""
    return rows.where(
        F.when(F.col("error").isNull(), True).otherwise(F.raise_error("error"))
    )


def read_lines(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read each `line` of the listed files. Sort by `block_start` and `line_no` to get file order.

    Lines are split on line feeds only. The other columns of `files` are copied to every line.
    """
    last_offset = F.greatest(F.col("size_bytes") - 1, F.lit(0))
    block_starts = F.explode(F.sequence(F.lit(0), last_offset, F.lit(block_bytes)))
    blocks_df = files.drop("error").withColumn("block_start", block_starts)
    extra_fields = StructType.fromDDL("lines array<binary>, error string")
    schema = StructType([*blocks_df.schema, *extra_fields])
    arrow_schema = to_arrow_schema(schema)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stores = StoreCache()
        buffer = []
        buffered_bytes = 0
        for block in (row for batch in batches for row in batch.to_pylist()):
            try:
                with stores[block["store"]].reader(block["path"]) as file:
                    block["lines"] = _read_block_lines(
                        file, block["block_start"], block_bytes
                    )
            except OSError as error:
                block |= {"lines": [None], "error": str(error)}
            buffer.append(block)
            buffered_bytes += min(block["size_bytes"], block_bytes)
            if buffered_bytes >= block_bytes or len(buffer) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    contents_df = _repartition_by_key(blocks_df, "path", "block_start").mapInArrow(
        read_blocks, schema
    )
    lines_df = contents_df.select(
        "*", F.posexplode("lines").alias("line_no", "line")
    ).drop("lines")
    return lines_df.withColumn("line", F.col("line").cast("string"))


def read_logs(
    spark: SparkSession, log_root: str, families: Iterable[LogFamily] = FAMILIES
) -> DataFrame:
    """Read the log lines under `log_root`, each with its `path` and `family`."""
    predicate = (
        F.col("family").isin([family.name for family in families])
        | F.col("error").isNotNull()
    )
    logs_df = list_logs(create_single_root_df(spark, log_root)).where(predicate)
    return fail_on_error(read_lines(fail_on_error(logs_df)))


def list_matching(spark: SparkSession, pattern: str) -> DataFrame:
    """List the files that match `pattern` and, recursively, all files in matching folders."""

    def list_recursively(store: Store, entry: dict) -> list[FileInfo]:
        return store.children(entry["path"], recursive=True)

    entries_df = _expand_folders(
        _expand_roots(create_single_root_df(spark, pattern)), list_recursively
    )
    return fail_on_error(entries_df.dropna(how="all", subset=["size_bytes", "error"]))


def read_matching(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the lines of the files that `list_matching` finds for `pattern`."""
    return fail_on_error(read_lines(list_matching(spark, pattern)))


def _read_block_lines(file: pa.NativeFile, start: int, length: int) -> list[bytes]:
    """Read the complete lines that begin in the byte range `[start, start + length)`."""
    stream = io.BufferedReader(file)
    if start:
        stream.seek(start - 1)
        stream.readline(length + 1)
    bytes_to_read = max(min(start + length, file.size()) - stream.tell(), 0)
    data = stream.read(bytes_to_read)
    if data and not data.endswith(b"\n"):
        data += stream.readline()
    if not start:
        data = data.removeprefix(codecs.BOM_UTF8)
    return data.removesuffix(b"\n").split(b"\n") if data else []


def _expand_roots(roots: DataFrame) -> DataFrame:
    """Expand each root pattern into one row per matching folder or file."""
    working_folder = get_working_folder(roots.sparkSession)

    def expand_root(stores: StoreCache, root: dict) -> Iterator[dict]:
        store_uri, pattern = split_location(root["log_root"], working_folder)
        segments = [part for part in pattern.split("/") if part not in ("", ".")]
        for file_info in stores[store_uri].find("", segments):
            entry = _entry(stores[store_uri], file_info)
            yield entry | {"store": store_uri, "machine": entry["path"]}

    schema = StructType([*roots.schema, *StructType.fromDDL(_ENTRY_SCHEMA)])
    return _flat_map_rows(roots, "log_root", schema, expand_root)


def _expand_folders(
    entries_df: DataFrame, list_fn: Callable[[Store, dict], Iterable[FileInfo]]
) -> DataFrame:
    """Replace each folder row with its entries from `list_fn`. File and error rows pass through."""

    def expand_folder(stores: StoreCache, entry: dict) -> Iterable[dict]:
        if entry["error"] or entry["size_bytes"] is not None:
            return [{}]
        store = stores[entry["store"]]
        return (_entry(store, file_info) for file_info in list_fn(store, entry))

    return _flat_map_rows(entries_df, "path", entries_df.schema, expand_folder)


def _flat_map_rows(
    rows: DataFrame,
    key: str,
    schema: StructType,
    expand_fn: Callable[[StoreCache, dict], Iterable[dict]],
) -> DataFrame:
    """Emit each row merged with each dict from `expand_fn`, or with `error` set on failure."""
    arrow_schema = to_arrow_schema(schema)

    def expand_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        stores = StoreCache()
        for row in (row for batch in batches for row in batch.to_pylist()):
            try:
                yield from (row | values for values in expand_fn(stores, row))
            except (OSError, ValueError) as error:
                yield row | {"error": f"cannot list {row['log_root']}: {error}"}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(expand_rows(batches), _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return _repartition_by_key(rows, key).mapInArrow(process_partition, schema)


def _entry(store: Store, file_info: FileInfo) -> dict:
    mtime_ms = file_info.mtime_ns // 10**6 if file_info.is_file else None
    return {
        "path": store.path_of(file_info),
        "modified_ms": mtime_ms,
        "size_bytes": file_info.size,
    }


def _repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition with a fixed count to prevent AQE coalescing: rows are small but expensive."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )
