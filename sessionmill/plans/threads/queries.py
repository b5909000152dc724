"""Entry points that run the thread analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionmill.plans.records.queries import load_raw, run_analysis
from sessionmill.plans.records.typed import typed_copies
from sessionmill.plans.threads import links


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's thread root and depth, flagging orphaned and cyclic chains."""
    records = typed_copies(load_raw(spark, data_dir), links.thread_roots.fields)
    return links.thread_roots(records)


def abandoned_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and tokens per session abandoned by resuming from an earlier message."""
    records = typed_copies(load_raw(spark, data_dir), links.abandoned_branches.fields)
    return links.abandoned_branches(records)


def session_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions that were resumed or forked from one another into families."""
    return run_analysis(links.session_families, spark, data_dir)
