"""Read corpus tables from a data directory, each stored as `<name>.parquet` (file or directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionmill.session import configure
from sessionmill.sources.filesystem import count_bytes, count_files, escape_glob

# Standard table schemas. The first column is the document, vector, page or conversation id.
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Default Parquet row group size. A row group is the smallest split that a task can read.
_ROW_GROUP_BYTES = 2**27


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, including extra columns. Inputs with few splits are repartitioned by id."""
    path = f"{data_dir}/{name}.parquet"
    cores = spark.sparkContext.defaultParallelism
    df = configure(spark).read.parquet(escape_glob(path))
    if (
        2 * max(count_files(spark, path), count_bytes(spark, path) // _ROW_GROUP_BYTES)
        > cores
    ):
        return df
    return df.repartition(cores, SCHEMAS[name].split()[0])
