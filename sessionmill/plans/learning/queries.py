"""Machine learning jobs that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionmill.plans.labelling.queries import load_labels
from sessionmill.plans.learning import flags, outliers, topics, turn_times
from sessionmill.plans.records.queries import run_analysis, with_insert_no
from sessionmill.sources.datasets import read_dataset


def learn_session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled sessions, then score the exported sessions for each flag."""
    digests_df = read_dataset(spark, data_dir, "session_digests")
    return flags.score_flags(digests_df, load_labels(spark, data_dir))


def predict_turn_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration of each timed turn."""
    return with_insert_no(run_analysis(turn_times.expected_durations, spark, data_dir))


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions into eight topics by their first question."""
    return run_analysis(topics.question_topics, spark, data_dir)


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sessions by an outlier score based on length, tokens, tool mix and failures."""
    return run_analysis(outliers.unusual_sessions, spark, data_dir)
