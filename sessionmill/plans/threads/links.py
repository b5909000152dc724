"""Parent link traversal within and across sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.operators.components import connected_components
from sessionmill.operators.forest import Forest, resolve_forest
from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.ranking import latest_per_key
from sessionmill.plans.records.kinds import has_session_id, is_message
from sessionmill.plans.records.typed import requires_fields
from sessionmill.sources.scratch import materialize


def _build_thread_forest(records: DataFrame, *columns: str) -> Forest:
    """Build a forest from the latest row per session and uuid; `records` may contain duplicates."""
    keyed_records = records.filter(has_session_id() & (F.col("uuid") != ""))
    nodes = latest_per_key(keyed_records, ["uuid", "session_id"], "arrival").select(
        F.col("session_id").alias("scope"),
        F.col("uuid").alias("node"),
        F.nullif("parent_uuid", F.lit("")).alias("parent"),
        "ts",
        *columns,
    )
    return resolve_forest(nodes, nearness="ts")


@requires_fields("parent_uuid")
def thread_roots(records: DataFrame) -> DataFrame:
    """Return each record's `root_uuid`, `depth` and parent chain `status`.

    The status is 'rooted', 'orphaned' (an ancestor is missing from the session) or 'cyclic'.
    """
    is_dangling = F.col("dangling")
    status = (
        F.when(is_dangling, "orphaned").when(~is_dangling, "rooted").otherwise("cyclic")
    )
    nodes = _build_thread_forest(records).nodes.select(
        "scope", "node", "root", "depth", status
    )
    return nodes.toDF("session_id", "uuid", "root_uuid", "depth", "status")


@requires_fields("parent_uuid", "type", "output_tokens")
def abandoned_branches(records: DataFrame) -> DataFrame:
    """Count messages and tokens per session that are off the path to a thread's last message."""
    recency_key = F.when(is_message(), F.struct("ts", "arrival"))
    nodes = _build_thread_forest(
        records, "type", "arrival", "output_tokens"
    ).with_path_to(recency_key, "live")
    abandoned_tokens = F.when(F.col("live"), 0).otherwise(F.col("output_tokens"))
    return (
        nodes.filter(is_message())
        .groupBy(F.col("scope").alias("session_id"))
        .agg(
            F.count_distinct("root").alias("threads"),
            F.count_if("live").alias("live_msgs"),
            F.count_if(~F.col("live")).alias("abandoned_msgs"),
            F.sum(abandoned_tokens).alias("abandoned_tokens"),
        )
    )


@requires_fields("parent_uuid")
def session_families(records: DataFrame) -> DataFrame:
    """Assign each session to a family: a connected component of resumed or forked sessions.

    Two sessions are linked when one contains a record that the other also contains or references
    as a parent. Each such session gets one edge to the record's minimum session id, which avoids
    pairwise edges.
    """
    exploded_ids = F.posexplode(F.array("uuid", "parent_uuid")).alias("role", "id")
    id_refs = materialize(
        records.filter(has_session_id()).select("session_id", exploded_ids)
    )
    non_empty_refs = id_refs.filter(F.col("id") != "")
    shared_ids = (
        non_empty_refs.groupBy("id")
        .agg(
            F.min("session_id").alias("least"),
            ((F.min("role") == 0) & (F.min("session_id") < F.max("session_id"))).alias(
                "links"
            ),
        )
        .filter("links")
    )
    edges = (
        skew_join_aggregate(non_empty_refs, shared_ids, ["id"])
        .select("session_id", "least")
        .distinct()
    )
    members = connected_components(edges)
    family_sizes = members.groupBy("least").agg((F.count("*") + 1).alias("family_size"))
    representatives = family_sizes.withColumn("member", F.col("least"))
    families = skew_join_aggregate(members, family_sizes, ["least"]).unionByName(
        representatives
    )
    sessions = id_refs.select("session_id").distinct()
    return sessions.join(
        families, F.col("session_id") == F.col("member"), "left"
    ).select(
        "session_id",
        F.coalesce("least", "session_id").alias("family_id"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )
