"""Detect machines that have stopped delivering logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.functions.json_fields import or_empty, parse_object
from sessionmill.plans.ingest.scans import is_accepted
from sessionmill.plans.records.typed import TAG_JSON_PATHS


def find_silent_machines(
    scans: DataFrame, max_staleness: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return the roots with no accepted scan within `max_staleness` of the fleet's latest scan.

    `reason` is 'rejected' if a root is still scanning or never had a scan accepted, else 'stopped'.
    `user_name` and `team` come from its last accepted scan and identify whom to contact.
    """
    started_at = F.col("started_at")
    accepted = F.col("accepted")
    # Each root has one row per scan, so window size grows with scan count, not log volume.
    last_accepted = F.max(F.when(accepted, started_at)).over(
        Window.partitionBy("log_root")
    )
    never_accepted = F.col("last_accepted").isNull()
    machines = (
        scans.withColumn("accepted", is_accepted())
        .withColumn("last_accepted", last_accepted)
        .groupBy("log_root", "last_accepted")
        .agg(
            F.max(started_at).alias("last_pass"),
            F.count_if(never_accepted | (started_at > F.col("last_accepted"))).alias(
                "rejected_since"
            ),
            F.max_by(
                or_empty(F.col("metadata")), F.when(accepted, F.col("scan_id"))
            ).alias("tags"),
        )
        .withColumn("now", scans.select(F.max(started_at)).scalar())
    )
    cutoff = F.col("now") - F.lit(max_staleness)
    tags = parse_object(
        F.col("tags"), ", ".join(f"{tag}: string" for tag in TAG_JSON_PATHS.values())
    )
    has_tags = F.col("tags").isNotNull()
    reason = F.when(
        never_accepted | (F.col("last_pass") >= cutoff), "rejected"
    ).otherwise("stopped")
    return machines.filter(never_accepted | (F.col("last_accepted") < cutoff)).select(
        "log_root",
        reason.alias("reason"),
        "last_pass",
        ((F.unix_micros("now") - F.unix_micros("last_pass")) / 1e6).alias("silent_sec"),
        "last_accepted",
        "rejected_since",
        *[
            F.when(has_tags, or_empty(tags[tag])).alias(name)
            for name, tag in TAG_JSON_PATHS.items()
        ],
    )
