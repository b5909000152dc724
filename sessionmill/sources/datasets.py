"""Readers for a data directory's datasets, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sessionmill.session import configure
from sessionmill.sources.filesystem import escape_glob

SCHEMAS = {
    # Stored log records with loader metadata. A higher insert_no means a later insert.
    "raw_records": "insert_no bigint, path string, data string, metadata string",
    # Scans of a machine's log directory, the files found by each scan, and their lines.
    "log_scans": "scan_id bigint, log_root string, started_at timestamp, metadata string",
    "log_files": "scan_id bigint, path string, modified_at timestamp, size_bytes bigint",
    "log_lines": "scan_id bigint, path string, line_no bigint, line string",
    # Sessions to label, existing labels, the prompts sent to the model, and its responses.
    "session_digests": (
        "digest_no bigint, session_id string, project string, summary string, "
        "user_msgs bigint, conversation string"
    ),
    "label_log": "line_no bigint, line string",
    "prompt_files": "batch_id bigint, prompt string",
    "model_replies": "reply_id bigint, batch_id bigint, reply string",
}

# Evenly distributed repartition keys for the datasets whose JSON is expensive to parse.
_REPARTITION_KEYS = {
    "raw_records": ("insert_no",),
    "log_lines": ("scan_id", "path", "line_no"),
    "label_log": ("line_no",),
    "model_replies": ("reply_id",),
}
_STREAM_BYTES_PER_CORE = 2**28


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a batch DataFrame."""
    path = escape_glob(f"{data_dir}/{name}.parquet")
    df = configure(spark).read.schema(SCHEMAS[name]).parquet(path)
    return (
        repartition_small_scan(df, *_REPARTITION_KEYS[name])
        if name in _REPARTITION_KEYS
        else df
    )


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several datasets as batch DataFrames."""
    return [read_dataset(spark, data_dir, name) for name in names]


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a file stream, including files added later."""
    # The braces make the path a glob, which is the only way a file stream accepts a single file.
    return stream_files(
        spark, SCHEMAS[name], f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    )


def stream_files(spark: SparkSession, schema: StructType | str, glob: str) -> DataFrame:
    """Stream the Parquet files under a glob."""
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .parquet(glob, recursiveFileLookup=True)
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that sizes micro-batches to the cluster and accepts files of any age.

    By default, Spark ignores new files modified more than a week before the newest file.
    """
    max_bytes = _STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return configure(spark).readStream.options(
        maxBytesPerTrigger=max_bytes, maxFileAge="36500d"
    )


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with too few splits to keep the cores busy; leave larger scans as is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *keys) if df.rdd.getNumPartitions() * 2 <= cores else df
    )


def create_empty_df(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer recognizes as empty."""
    schema = StructType.fromDDL(schema_ddl)
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).filter(F.lit(False))
