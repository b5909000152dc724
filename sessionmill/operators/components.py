"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
In practice it converges in a logarithmic number of iterations. It never increases the edge count
and needs no adjacency lists: even for high-degree nodes, the minimum neighbour is computed by an
aggregation and joined back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.shipping import register_pickle_by_value
from sessionmill.sources.scratch import iterate_until

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (`member`) to the minimum node of its connected component (`least`).

    The minimum node itself gets no row. `edges` must have two non-null columns of the same type.
    Edge direction, duplicate edges and self-loops are ignored.
    """
    # After batch contraction, every edge points from a larger node to a smaller one.
    edges = edges.toDF("member", "least")
    stars = edges.mapInPandas(_contract_batches, edges.schema)
    return iterate_until(
        stars, lambda df: _small_star(_large_star(df)), _is_star_forest
    )


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute components in memory, returning each non-minimum node and its component's minimum."""
    codes, nodes = pd.factorize(np.concatenate([src, dst]), sort=True)
    endpoints = codes.reshape(2, -1)
    labels = np.arange(len(nodes))
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        np.minimum.at(
            labels, labels[endpoints].max(axis=0), labels[endpoints].min(axis=0)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    members = np.flatnonzero(labels != np.arange(len(nodes)))
    return nodes[members], nodes[labels[members]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("member", "least")).alias("side", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return nodes.where((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum out-neighbour, if it has one."""
    min_targets = edges.groupBy(F.col("member").alias("least")).agg(
        F.min("least").alias("lowest")
    )
    joined = skew_join_aggregate(edges, min_targets, ["least"], "left")
    return joined.select(
        "member", F.coalesce("lowest", "least").alias("least")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its out-neighbours to the minimum among them."""
    min_targets = edges.groupBy("member").agg(F.min("least").alias("lowest"))
    source = F.when(F.col("least") == F.col("lowest"), F.col("member")).otherwise(
        F.col("least")
    )
    new_edges = skew_join_aggregate(edges, min_targets, ["member"]).select(
        source, "lowest"
    )
    return new_edges.toDF("member", "least").distinct()


def _contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contract each batch's edges into stars with the same connectivity to save iterations."""
    for batch in batches:
        members, roots = spanning_stars(
            batch["member"].to_numpy(), batch["least"].to_numpy()
        )
        yield pd.DataFrame({"member": members, "least": roots})
