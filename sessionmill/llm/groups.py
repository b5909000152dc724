"""Near-duplicate groups, each identified by its minimum id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.operators.components import connected_components
from sessionmill.operators.joins import skew_join_aggregate


def assign_group_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `leader` column to `nodes`: the minimum `first` in each node's connected component.

    `nodes` has one row per `node` (a set of exact duplicates), with their minimum id in `first`.
    `edges` has two columns of node ids.
    """
    roots = connected_components(edges).toDF("node", "root")
    with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    leaders = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    return skew_join_aggregate(with_roots, leaders, ["root"]).drop("root")
