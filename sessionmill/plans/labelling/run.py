"""Resumable labelling pipeline, from digests to stored labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.plans.labelling.digests import build_digests
from sessionmill.plans.labelling.labels import LABEL_FIELDS, store_labels
from sessionmill.plans.labelling.model import Model, query_model
from sessionmill.plans.labelling.prompts import (
    INSTRUCTIONS,
    render_batches,
    write_prompts,
)
from sessionmill.plans.labelling.replies import (
    get_latest_reply_labels,
    extract_reply_labels,
)
from sessionmill.plans.records.kinds import is_message
from sessionmill.plans.records.typed import requires_fields
from sessionmill.sources.outputs import get_current_run, publish, read_published
from sessionmill.sources.scratch import materialize
from sessionmill.sources.tables import KeyedTable

logger = logging.getLogger(__name__)

LABEL_LOG = "label_log"


class ModelUnavailableError(RuntimeError):
    """Raised when every model call in a wave fails. Labels from earlier waves remain stored."""


def label_sessions(
    digests: DataFrame,
    model: Model,
    table: KeyedTable,
    folder: str,
    *,
    instructions: str = INSTRUCTIONS,
    concurrency: int | None = None,
    batches_per_wave: int = 10_000,
) -> DataFrame:
    """Label non-trivial sessions missing from `table`; return their `batch_id` and stored label.

    `digests` must have one row per session. `prompts`, `replies` and `label_log` are written under
    `folder`.

    Model calls cost money, so batches are sent in waves of `batches_per_wave`, and each wave's
    replies are saved before parsing. An interruption loses at most the in-flight wave. Sessions
    that the model fails on or omits stay pending for the next run. Raises `ModelUnavailableError`
    if every call in a wave fails.
    """
    spark = table.spark
    replies_folder = f"{folder}/replies"
    log_folder = f"{folder}/{LABEL_LOG}"
    if get_current_run(spark, replies_folder):
        recovered_labels = _get_accepted_labels(read_published(spark, replies_folder))
        # Anti-join on the full history so that invalidated labels are not restored.
        store_labels(
            recovered_labels.join(table.history(), "session_id", "left_anti"),
            table,
            log_folder,
        )

    batches = render_batches(digests, table.current(), order="session_id")
    prompts = write_prompts(batches, f"{folder}/prompts", instructions)
    total_batches = prompts.count()
    if total_batches > batches_per_wave:
        # Range-partition by batch id so that each wave reads only its own files.
        prompts = materialize(prompts.drop("body").repartitionByRange("batch_id"))
    for offset in range(0, total_batches, batches_per_wave):
        wave = prompts.filter(
            F.col("batch_id").between(offset, offset + batches_per_wave - 1)
        )
        replies = publish(query_model(wave, model, concurrency), replies_folder)
        store_labels(_get_accepted_labels(replies), table, log_folder)
        sent_count, reply_count = replies.agg(F.count("*"), F.count("reply")).first()
        logger.info("%d of %d batches sent", offset + sent_count, total_batches)
        if not reply_count:
            raise ModelUnavailableError(
                f"all {sent_count} calls failed; the executors' logs say why"
            )
        if reply_count < sent_count:
            logger.warning(
                "%d calls failed; the executors' logs say why", sent_count - reply_count
            )

    prompted_sessions = prompts.select(
        F.explode("session_ids").alias("session_id"), "batch_id"
    )
    return prompted_sessions.join(table.current(), "session_id").select(
        "session_id", "batch_id", *LABEL_FIELDS
    )


@requires_fields(*build_digests.fields)
def label_records(
    records: DataFrame, model: Model, table: KeyedTable, folder: str, **options: object
) -> DataFrame:
    """Build digests for unlabelled sessions and pass them to `label_sessions` with `options`.

    The result also includes `user_msgs`.
    """
    # Filter out only messages, because a summary also applies to the other sessions in its file.
    keyed_records = records.withColumn(
        "speaker", F.when(is_message(), F.col("session_id"))
    )
    labelled_ids = table.current().select(F.col("session_id").alias("speaker"))
    digests = materialize(
        build_digests(
            skew_join_aggregate(keyed_records, labelled_ids, ["speaker"], "left_anti")
        )
    )
    new_labels = label_sessions(digests, model, table, folder, **options)
    return new_labels.join(digests.select("session_id", "user_msgs"), "session_id")


def _get_accepted_labels(replies: DataFrame) -> DataFrame:
    # A conversation can quote a marker line, so validate ids against the batch's `session_ids`.
    labels = extract_reply_labels(replies.withColumn("reply_id", F.col("batch_id")))
    return get_latest_reply_labels(
        labels.filter(F.array_contains("session_ids", F.col("session_id")))
    )
