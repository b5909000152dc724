"""Labelling jobs that run on a data directory and write their output to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionmill.plans.ingest.queries import create_populated_raw_table
from sessionmill.plans.ingest.scans import parse_loadable_rows
from sessionmill.plans.labelling import (
    digests,
    labels,
    prompts,
    rates,
    replies,
    requeue,
)
from sessionmill.plans.labelling.model import (
    Model,
    query_model,
    cue_model,
    dry_run_model,
)
from sessionmill.plans.labelling.run import label_records, label_sessions
from sessionmill.plans.records.queries import load_raw, run_analysis
from sessionmill.sources.datasets import read_dataset, read_datasets
from sessionmill.sources.labelling_files import read_label_log, read_prompt_files
from sessionmill.sources.outputs import publish
from sessionmill.sources.scratch import (
    materialize,
    create_scratch_database,
    new_scratch_path,
)
from sessionmill.sources.tables import KeyedTable


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest label for each session from the label log."""
    return labels.latest_labels(read_dataset(spark, data_dir, "label_log"))


def stored_classification(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Create a classification table in a scratch database and populate it from the label log."""
    table = labels.open_classification_table(spark, create_scratch_database(spark))
    labels.load_label_log(table, read_dataset(spark, data_dir, "label_log"))
    return table


def build_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every stored session as a JSON digest, and read the export back."""
    return digests.export_digests(load_raw(spark, data_dir), new_scratch_path(spark))


def meaningful_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported digests that are long enough to label."""
    return digests.meaningful(read_dataset(spark, data_dir, "session_digests"))


def labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the sessions in the label log."""
    return labels.labelled_ids(read_dataset(spark, data_dir, "label_log"))


def pending_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported digests that still need a label."""
    digests_df = read_dataset(spark, data_dir, "session_digests")
    pending_df = prompts.get_pending_digests(digests_df, labelled_ids(spark, data_dir))
    return pending_df.select("digest_no", "session_id")


def batch_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch id and position that each pending digest would be assigned."""
    return prompts.assign_batches(pending_sessions(spark, data_dir), "digest_no")


def rendered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the prompt bodies for pending sessions without writing them."""
    digests_df = read_dataset(spark, data_dir, "session_digests")
    return prompts.render_batches(digests_df, labelled_ids(spark, data_dir))


def prepare_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one prompt file per 20 pending sessions, and return the batch contents."""
    batches_df = rendered_batches(spark, data_dir)
    return prompts.write_prompts(batches_df, new_scratch_path(spark)).drop("prompt")


def written_prompt_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prompt files, then read them back and count the sessions in each."""
    folder = new_scratch_path(spark)
    prompts.write_prompts(rendered_batches(spark, data_dir), folder)
    return prompts.batch_manifest(read_prompt_files(spark, folder))


def answered_prompts(
    spark: SparkSession, data_dir: str, model: Model = dry_run_model
) -> DataFrame:
    """Send the pending prompt files to `model`, save its replies, and return the parsed flags."""
    prompts_df = read_dataset(spark, data_dir, "prompt_files")
    replies_df = query_model(
        prompts_df.withColumn("session_ids", prompts.extract_marker_ids()), model
    )
    labels_df = replies.extract_reply_labels(
        publish(replies_df, new_scratch_path(spark))
    )
    return labels_df.select("batch_id", "session_id", *labels.FLAGS)


def accepted_reply_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's latest label from replies to prompts that included the session."""
    accepted_df = replies.get_latest_reply_labels(
        parse_model_replies(spark, data_dir).filter("in_batch")
    )
    return accepted_df.select("session_id", *labels.LABEL_FIELDS)


def logged_reply_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the accepted labels, and read them back from the JSONL log as the next run would."""
    table = labels.open_classification_table(spark, create_scratch_database(spark))
    log_path = new_scratch_path(spark)
    labels.store_labels(accepted_reply_labels(spark, data_dir), table, log_path)
    return labels.latest_labels(read_label_log(spark, log_path))


def labelling_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the eligible, labelled and remaining sessions."""
    digests_df, log_df = read_datasets(spark, data_dir, "session_digests", "label_log")
    return prompts.labelling_progress(digests_df, log_df)


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending prompt files with the number of sessions in each."""
    return prompts.batch_manifest(read_dataset(spark, data_dir, "prompt_files"))


def load_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the label log into a classification table and return its current rows."""
    return stored_classification(spark, data_dir).current().drop("revision")


def label_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every line of the label log."""
    return labels.audit_label_log(read_dataset(spark, data_dir, "label_log"))


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labels from the model's replies, marking those whose session was not in the prompt."""
    return replies.parse_replies(
        *read_datasets(spark, data_dir, "model_replies", "prompt_files")
    )


def merge_reply_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reply labels into the stored labels, and return each session's merge action."""
    replies_df, prompts_df = read_datasets(
        spark, data_dir, "model_replies", "prompt_files"
    )
    table = stored_classification(spark, data_dir)
    return replies.merge_reply_labels(
        replies_df, prompts_df, table, new_scratch_path(spark)
    )


def unanswered_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that were sent to the model but are still unlabelled, with the reason."""
    input_dfs = read_datasets(
        spark, data_dir, "prompt_files", "model_replies", "label_log"
    )
    return replies.unanswered_sessions(*input_dfs)


def label_sessions_end_to_end(
    spark: SparkSession, data_dir: str, model: Model = dry_run_model
) -> DataFrame:
    """Run the pipeline from stored records to stored labels, and return the new labels' flags."""
    table = stored_classification(spark, data_dir)
    labelled_df = run_analysis(
        label_records, spark, data_dir, model, table, new_scratch_path(spark)
    )
    return labelled_df.select("session_id", "batch_id", "user_msgs", *labels.FLAGS)


def classify_sessions_with_model(
    spark: SparkSession, data_dir: str, model: Model = cue_model
) -> DataFrame:
    """Classify the unlabelled exported sessions with `model`, and return flags and reasons."""
    sessions_df = materialize(
        digests.merge_digests(meaningful_sessions(spark, data_dir))
    )
    table = stored_classification(spark, data_dir)
    return label_sessions(sessions_df, model, table, new_scratch_path(spark))


def requeue_changed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scans into the stored records, and requeue sessions whose conversation changed."""
    incoming_df = parse_loadable_rows(
        *read_datasets(spark, data_dir, "log_scans", "log_lines")
    )
    raw_table = create_populated_raw_table(spark, data_dir)
    label_table = stored_classification(spark, data_dir)
    return requeue.merge_and_requeue(
        raw_table, incoming_df, label_table, new_scratch_path(spark)
    )


def label_rates_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelling coverage and the session count for each flag, per project."""
    digests_df = read_dataset(spark, data_dir, "session_digests")
    return rates.rates_by_project(digests_df, load_labels(spark, data_dir))


def label_rates_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each model was corrected by users or was right in a disagreement."""
    return run_analysis(
        rates.rates_by_model, spark, data_dir, load_labels(spark, data_dir)
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how stable each flag is when a session is relabelled."""
    return rates.label_agreement(read_dataset(spark, data_dir, "label_log"))
