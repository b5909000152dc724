"""Build numbered prompt batches from unlabelled sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.ordered import RunningTotal, with_window_columns
from sessionmill.plans.labelling.digests import LONGEST_TEXT_BYTES, meaningful
from sessionmill.plans.labelling.labels import parse_label_lines, labelled_ids
from sessionmill.sources.datasets import repartition_small_scan
from sessionmill.sources.labelling_files import (
    read_digests,
    read_label_log,
    write_prompt_files,
)
from sessionmill.sources.scratch import materialize

BATCH_SIZE = 20

# Each session in a prompt starts with the marker line "=== SESSION <id> ===".
MARKER_START = "=== SESSION"
MARKER_END = "==="
MARKER_PATTERN = f"^{MARKER_START} (.*) {MARKER_END}$"
# Java regex flags: anchors match on every line, and only a line feed terminates a line.
_MULTILINE_FLAGS = "(?md)"

INSTRUCTIONS = """\
Below are transcripts of people working with a coding agent. Judge each transcript on its own.

Answer with one line of JSON per transcript and with nothing else. Each line is an object with
"session_id", copied from the transcript's heading, and four boolean flags, each with a string:

  "remarkable", "remarkable_reason": something happened that a colleague would want to read about.
  "user_corrected_agent", "correction_detail": the person showed that the agent had made a mistake.
  "agent_was_right", "agent_right_detail": the two disagreed and the agent's view held up.
  "sensitive_info", "sensitive_detail": secrets or personal data appear. Do not repeat them.

Where a flag is true, its string says why in one sentence. Where it is false, the string is empty.
A transcript with too little in it to judge gets four false flags.

"""


def get_pending_digests(digests: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return non-trivial digests missing from `labelled`, which must have one row per session."""
    return skew_join_aggregate(
        meaningful(digests), labelled, ["session_id"], "left_anti"
    )


def assign_batches(rows: DataFrame, order: str, size: int = BATCH_SIZE) -> DataFrame:
    """Add zero-based `batch_id` and `batch_pos` columns, ordered by the unique column `order`."""
    if size < 1:
        raise ValueError(f"a batch must hold at least one session, not {size}")
    numbered = with_window_columns(
        rows, [], [F.col(order)], number=RunningTotal(F.lit(1))
    )
    index = F.col("number") - 1
    batch_cols = {"batch_id": F.floor(index / size), "batch_pos": index % size}
    return numbered.withColumns(batch_cols).drop("number")


def format_session_text() -> Column:
    """Format a digest as prompt text. Null values are omitted."""
    summary = F.when(F.col("summary") != "", F.concat(F.lit("Summary: "), "summary"))
    return F.concat_ws(
        "\n",
        F.concat_ws(" ", F.lit(MARKER_START), "session_id", F.lit(MARKER_END)),
        F.concat_ws("", F.lit("Project: "), "project"),
        summary,
        F.concat_ws("", F.lit("User messages: "), F.col("user_msgs").cast("string")),
        F.concat("conversation", F.lit("\n\n")),
    )


def render_batches(
    digests: DataFrame,
    labelled: DataFrame,
    order: str = "digest_no",
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Group pending digests into rows of `batch_id`, `session_ids` and `body`.

    Filtering and numbering run on the ids; the large text columns are joined back afterwards. If a
    batch is too large for one Spark value, the job fails before that join and reports the batch's
    longest session.
    """
    session_size = F.struct(
        F.octet_length("conversation").alias("bytes"), "session_id"
    ).alias("weight")
    numbered = assign_batches(
        get_pending_digests(digests, labelled).select(order, session_size), order, size
    )
    batch_window = Window.partitionBy("batch_id")
    longest_session_id = F.max("weight").over(batch_window)["session_id"]
    size_error = F.raise_error(
        F.format_string("session %s makes its prompt too long", longest_session_id)
    )
    too_long = F.sum("weight.bytes").over(batch_window) > LONGEST_TEXT_BYTES
    validated_batch_id = F.when(too_long, size_error).otherwise(F.col("batch_id"))
    assignments = numbered.select(
        order, "batch_pos", validated_batch_id.alias("batch_id")
    )
    entry = F.struct("batch_pos", "session_id", format_session_text().alias("text"))
    return (
        digests.join(assignments, order)
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(
            "batch_id",
            F.col("entries.session_id").alias("session_ids"),
            F.array_join("entries.text", "").alias("body"),
        )
    )


def with_prompt(batches: DataFrame, instructions: str = INSTRUCTIONS) -> DataFrame:
    """Add a `prompt` column containing the instructions followed by the batch body."""
    return batches.withColumn("prompt", F.concat(F.lit(instructions), "body"))


def write_prompts(
    batches: DataFrame, folder: str, instructions: str = INSTRUCTIONS
) -> DataFrame:
    """Publish one numbered text file per batch, and return the batches with their `prompt`."""
    prompts = with_prompt(materialize(batches), instructions)
    write_prompt_files(repartition_small_scan(prompts, "batch_id"), folder)
    return prompts


def prepare_prompts(
    spark: SparkSession,
    digest_path: str,
    label_log_path: str,
    folder: str,
    instructions: str = INSTRUCTIONS,
) -> DataFrame:
    """Write prompt files for the exported sessions that are missing from the label log."""
    digests = materialize(read_digests(spark, digest_path))
    labelled = labelled_ids(read_label_log(spark, label_log_path))
    return write_prompts(render_batches(digests, labelled), folder, instructions)


def labelling_progress(
    digests: DataFrame, log: DataFrame, size: int = BATCH_SIZE
) -> DataFrame:
    """Return a one-row summary of non-trivial digests, labelled sessions and remaining work.

    `classified` counts all labelled sessions, including those without a digest.
    """
    eligible = meaningful(digests).select(
        "session_id", F.length(format_session_text()).alias("chars")
    )
    sessions = (
        eligible.unionByName(
            parse_label_lines(log).select("session_id"), allowMissingColumns=True
        )
        .groupBy("session_id")
        .agg(
            F.count("chars").alias("digests"),
            F.sum("chars").alias("chars"),
            F.bool_or(F.col("chars").isNull()).alias("labelled"),
        )
    )
    remaining = F.sum(F.when(~F.col("labelled"), F.col("digests")))
    return sessions.agg(
        F.sum("digests").alias("meaningful"),
        F.count_if("labelled").alias("classified"),
        remaining.alias("remaining"),
        F.ceil(remaining / size).alias("batches"),
        F.sum(F.when(~F.col("labelled"), F.col("chars"))).alias("body_chars"),
    ).fillna(0)


def extract_marker_ids() -> Column:
    """Extract the distinct session ids from the marker lines in `prompt`."""
    return F.array_distinct(
        F.regexp_extract_all("prompt", F.lit(_MULTILINE_FLAGS + MARKER_PATTERN))
    )


def get_prompted_sessions(prompts: DataFrame) -> DataFrame:
    """Return one row per `batch_id` and distinct `session_id` in that prompt's marker lines."""
    return prompts.select(
        "batch_id", F.explode(extract_marker_ids()).alias("session_id")
    )


def batch_manifest(prompts: DataFrame) -> DataFrame:
    """Count the lines with the session marker prefix per prompt, and add the total batch count."""
    marker_count = F.regexp_count("prompt", F.lit(f"{_MULTILINE_FLAGS}^{MARKER_START}"))
    return prompts.select(
        "batch_id",
        marker_count.cast("bigint").alias("sessions"),
        prompts.select(F.count("*")).scalar().alias("total_batches"),
    )
