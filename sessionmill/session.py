"""Spark session settings that the jobs depend on."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These affect results: dates are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# These only affect performance, and values set by the deployment take precedence.
PREFERRED_SETTINGS = {
    # One bot session can dominate the log, so splitting the skewed key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text rows can be large, and a Python task holds several copies of its batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streaming state never expires, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings to a session that the caller owns."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    # Cap file listing tasks: Spark defaults to one per path, and the logs are many small files.
    listing_settings = {_LISTING_TASKS: str(2 * spark.sparkContext.defaultParallelism)}
    for key, value in (PREFERRED_SETTINGS | listing_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's file system."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_checkpoint_folder(spark: SparkSession) -> str | None:
    """Return the configured checkpoint directory, if any. It is assumed to be shared storage."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def build_session(
    app_name: str = "sessionmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and catalog settings come from the deployment."""
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    return configure(builder.getOrCreate())
