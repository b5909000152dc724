"""Readers and writers for labelling files shared with other tools: digests, prompts and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.functions.json_fields import MAX_STRING_LENGTH
from sessionmill.sources.datasets import SCHEMAS, create_empty_df
from sessionmill.sources.filesystem import escape_glob, has_match
from sessionmill.sources.log_files import list_matching
from sessionmill.sources.outputs import get_current_run, new_run, next_numbered_path

DIGEST_COLUMNS = "session_id string, project string, summary string, user_msgs bigint, conversation string"
# The batch ID is in the partition folder name (as written here) or at the end of the file name.
_BATCH_NUMBER_PATTERN = r"(\d+)(?:/part-[^/]*)?\.txt\z"


def write_digests(digests_df: DataFrame, folder: str) -> None:
    """Publish digests as JSON Lines, which unlike a JSON array allows parallel reads and writes."""
    with new_run(digests_df.sparkSession, folder) as run_path:
        digests_df.write.json(run_path)


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read digests from `write_digests` output, or from files that each contain a JSON array.

    Sort by `digest_no` to get file order. An unreadable export or a digest without a `session_id`
    fails the job, so sessions are never dropped silently. JSON arrays are not splittable, so a
    large export should be spread over many files.
    """
    run_path = get_current_run(spark, path)
    reader = spark.read.schema(DIGEST_COLUMNS).options(
        mode="FAILFAST", maxStringLen=MAX_STRING_LENGTH
    )
    digests_df = reader.json(escape_glob(run_path or path), multiLine=not run_path)
    sort_key = F.struct(*_file_order())
    error_message = F.format_string(
        "a digest in %s has no session_id", "digest_no.file_path"
    )
    session_id = F.coalesce("session_id", F.raise_error(error_message))
    return digests_df.select(sort_key.alias("digest_no"), "*").withColumn(
        "session_id", session_id
    )


def read_label_log(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` of a JSONL file or folder. Return an empty DataFrame if it does not exist.

    Sort by `line_no` to get the lines in append order.
    """
    if not has_match(spark, escape_glob(path)):
        return create_empty_df(spark, SCHEMAS["label_log"])
    lines_df = spark.read.text(
        escape_glob(path), lineSep="\n", recursiveFileLookup=True
    )
    append_no = F.regexp_extract(
        "_metadata.file_path", r"/append-(\d+)/[^/]*\z", 1
    ).alias("append")
    return lines_df.select(F.struct(append_no, *_file_order()), "value").toDF(
        "line_no", "line"
    )


def append_label_log(labels_df: DataFrame, folder: str) -> None:
    """Append labels to the JSONL log in `folder`."""
    output_path = next_numbered_path(labels_df.sparkSession, f"{folder}/append")
    labels_df.write.json(output_path, ignoreNullFields=False)


def write_prompt_files(prompts_df: DataFrame, folder: str) -> None:
    """Publish one text file per `batch_id`. Each `prompt` must end in a line feed.

    Empty input writes no prompt files but still supersedes any previous run.
    """
    if (
        prompts_df.isEmpty()
        and get_current_run(prompts_df.sparkSession, folder) is None
    ):
        return
    # Strip the trailing line feed, since the text writer appends one to every row.
    text = F.left("prompt", F.length("prompt") - 1)
    with new_run(prompts_df.sparkSession, folder) as run_path:
        prompts_df.select("batch_id", text).write.partitionBy("batch_id").text(run_path)


def read_prompt_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `batch_id` and `prompt` from `write_prompt_files` or files like `batch_007.txt`."""
    folder = get_current_run(spark, folder) or folder
    glob = escape_glob(folder)
    if not has_match(spark, glob):
        return create_empty_df(spark, SCHEMAS["prompt_files"])
    files_df = spark.read.text(
        glob, wholetext=True, pathGlobFilter="*.txt", recursiveFileLookup=True
    )
    prompts_df = files_df.select(
        _extract_batch_id(F.col("_metadata.file_path")), "value"
    )
    # An empty file yields no row, so take the batch IDs from a file listing.
    batch_ids_df = (
        list_matching(spark, folder)
        .select(_extract_batch_id(F.col("path")))
        .dropna()
        .distinct()
    )
    return (
        batch_ids_df.join(prompts_df, "batch_id", "left")
        .fillna("")
        .toDF("batch_id", "prompt")
    )


def _file_order() -> list[Column]:
    row_id = F.monotonically_increasing_id().alias("row")
    return [F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), row_id]


def _extract_batch_id(path: Column) -> Column:
    return (
        F.regexp_extract(path, _BATCH_NUMBER_PATTERN, 1)
        .try_cast("bigint")
        .alias("batch_id")
    )
