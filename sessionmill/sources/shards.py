"""Sharded JSONL output that each run overwrites in place.

Numbered runs (see `outputs`) retain earlier output, which is unsuitable for data that may have to
be retracted. Here each run writes at least as many shards as any previous run, so no stale lines
remain and nothing has to be deleted. A marker file identifies the folder as owned by this job.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sessionmill.operators.shipping import register_pickle_by_value
from sessionmill.sources import filesystem
from sessionmill.sources.stores import Store, split_location

register_pickle_by_value(__name__)

# The marker file contains the export status: "writing" or "complete".
EXPORT_MARKER = "_SESSIONMILL_EXPORT"
_FILE_NAME_PATTERN = r"part-(\d{6})\.jsonl"


def overwrite_shards(lines_df: DataFrame, folder: str, num_shards: int) -> DataFrame:
    """Write a single column of lines to at least `num_shards` files and read them back.

    Raises FileExistsError if the folder is non-empty and has no marker. After a failure the
    marker still says "writing", and old and new shards are mixed until a run completes.
    """
    spark = lines_df.sparkSession
    pattern = filesystem.escape_glob(folder)
    store_uri, path = split_location(folder, filesystem.get_working_folder(spark))
    existing_names = {entry.base_name for entry in Store(store_uri).children(path)}
    if existing_names and EXPORT_MARKER not in existing_names:
        raise FileExistsError(
            f"{folder} was not made by an export; choose another folder"
        )
    existing_ids = [
        int(match[1])
        for name in existing_names
        if (match := re.fullmatch(_FILE_NAME_PATTERN, name))
    ]
    num_shards = max(num_shards, max(existing_ids, default=0) + 1)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        with Store(store_uri).writer(f"{path}/part-{partition_id:06d}.jsonl") as file:
            for batch in batches:
                lines = batch["line"].drop_null().to_pylist()
                file.write("".join(f"{line}\n" for line in lines).encode())
        yield from ()

    def write_marker(status: bytes) -> None:
        with Store(store_uri).writer(f"{path}/{EXPORT_MARKER}") as marker:
            marker.write(status)

    # Add a null row so that Spark does not skip the write tasks when the input is empty.
    padded_df = lines_df.toDF("line").union(spark.sql("SELECT NULL"))
    sharded_df = padded_df.repartition(num_shards, "line").sortWithinPartitions("line")
    filesystem.make_folder(spark, folder)
    write_marker(b"writing")
    sharded_df.mapInArrow(write_shard, "done boolean").collect()
    write_marker(b"complete")
    return spark.read.text(pattern, pathGlobFilter="part-*.jsonl")
