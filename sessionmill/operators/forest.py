"""Resolve roots, depths and ancestors in parent-child data of any depth, tolerating cycles.

Traversing with joins alone would shuffle every node once per doubling of the depth. Instead,
range partitioning co-locates nearby nodes, and the links within each Arrow batch are resolved in
memory. This produces fragments: connected subtrees no larger than a batch. Most trees are a single
fragment and need no further work. The few links between fragments are resolved by pointer doubling
with joins. No task has to hold an entire tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionmill.operators.shipping import register_pickle_by_value
from sessionmill.sources.scratch import materialize

register_pickle_by_value(__name__)

# `fragment` is null for nodes on a cycle. A node's subtree spans the ranks [rank, rank + size).
_LOCATION_SCHEMA = "fragment bigint, rank bigint, root string, dangling boolean, depth bigint, size bigint"


@dataclass(frozen=True)
class Forest:
    """Nodes annotated with their position in their tree.

    Attributes:
        nodes: The input rows with `root` (the last node in the parent chain), `depth` (the distance
            to the root) and `dangling` (whether the root references a missing parent). All three
            are null if the parent chain leads into a cycle.
        jumps: Jump tables, where entry k maps a fragment to its ancestor 2**k fragments up.
    """

    nodes: DataFrame
    jumps: tuple[DataFrame, ...]

    def with_path_to(self, priority: Column, output_col: str) -> DataFrame:
        """Return all rooted nodes, flagging each tree's highest-`priority` node and its ancestors.

        Nodes with a null priority are never selected.
        """
        nodes = self.nodes.filter(F.col("root").isNotNull())
        path_nodes = (
            nodes.groupBy("scope", "root")
            .agg(F.max_by(F.struct("fragment", "rank"), priority).alias("stop"))
            .select("stop.*")
            .dropna()
        )
        for jump in self.jumps:
            endpoints = F.array(
                F.struct("fragment", "rank"), F.struct("to.fragment", "to.rank")
            )
            path_nodes = (
                path_nodes.join(jump, "fragment", "left")
                .select(F.inline(endpoints))
                .dropna()
            )
        entry_points = path_nodes.distinct().withColumnRenamed("rank", "_entry")
        is_on_path = F.col("_entry").between(
            F.col("rank"), F.col("rank") + F.col("size") - 1
        )
        flagged = nodes.join(entry_points, "fragment", "left").withColumn(
            output_col, is_on_path.eqNullSafe(True)
        )
        return flagged.drop("_entry")


def resolve_forest(nodes: DataFrame, nearness: str) -> Forest:
    """Build a `Forest` from rows of `scope`, `node` and `parent` (null for a root).

    Other columns are preserved. Nodes must be unique within a scope, and parents are looked up in
    the same scope. `nearness` names a sort column that should tend to place parents close to their
    children; it only affects performance.
    """
    partitioned = (
        nodes.repartitionByRange("scope", nearness, "node")
        .sortWithinPartitions("scope", nearness, "node")
        .withColumn("_id", F.monotonically_increasing_id())
    )
    schema = StructType([*partitioned.schema, *StructType.fromDDL(_LOCATION_SCHEMA)])
    located = materialize(partitioned.mapInArrow(_locate_in_batches, schema))
    jumps = _jump_until_converged(_fragment_links(located))
    if jumps:
        target = F.when(F.col("settled"), F.col("to"))
        has_link = F.col("settled").isNotNull()
        resolved_cols = {
            "root": F.when(has_link, target["root"]).otherwise(F.col("root")),
            "dangling": F.when(has_link, target["dangling"]).otherwise(
                F.col("dangling")
            ),
            "depth": F.col("depth") + F.when(has_link, target["depth"]).otherwise(0),
        }
        located = located.join(jumps[-1], "fragment", "left").withColumns(resolved_cols)
    return Forest(located.drop("_id", "to", "settled"), tuple(jumps[:-1]))


def _fragment_links(located: DataFrame) -> DataFrame:
    """Link each fragment whose root has a parent in another fragment to that parent's location."""
    fragment_roots = located.filter(
        (F.col("_id") == F.col("fragment")) & F.col("dangling")
    )
    location = F.struct(
        "fragment", "rank", "root", "dangling", (F.col("depth") + 1).alias("depth")
    )
    return (
        fragment_roots.select("scope", F.col("parent").alias("node"), "fragment")
        .join(located.select("scope", "node", location.alias("to")), ["scope", "node"])
        .select("fragment", "to", F.lit(False).alias("settled"))
    )


def _jump_until_converged(links: DataFrame) -> list[DataFrame]:
    """Build jump tables by pointer doubling until no more fragments can be resolved.

    Any fragments left unresolved lead into a cycle.
    """
    jumps = [materialize(links)]
    unresolved_count = jumps[0].count()
    previous_count = 0
    if not unresolved_count:
        return []
    while unresolved_count not in (0, previous_count):
        next_hops = jumps[-1].toDF("via", "then", "then_settled")
        next_target = F.col("then").withField(
            "depth", F.col("to.depth") + F.col("then.depth")
        )
        joined = jumps[-1].join(next_hops, F.col("to.fragment") == F.col("via"), "left")
        jumps.append(
            materialize(
                joined.select(
                    "fragment",
                    F.coalesce(next_target, "to").alias("to"),
                    F.coalesce("then_settled", F.lit(True)).alias("settled"),
                )
            )
        )
        unresolved_count, previous_count = (
            jumps[-1].filter(~F.col("settled")).count(),
            unresolved_count,
        )
    return jumps


def _locate_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parent = _parent_indices(batch)
        root, depth = _find_roots(parent, (parent >= 0).astype(np.int64))
        is_cyclic = parent[root] >= 0
        rank, size = _subtree_ranges(np.where(is_cyclic, -1, parent))
        root = pa.array(root, mask=is_cyclic)
        new_cols = {
            "fragment": batch["_id"].take(root),
            "rank": pa.array(rank),
            "root": batch["node"].take(root),
            "dangling": batch["parent"].is_valid().take(root),
            "depth": pa.array(depth, mask=is_cyclic),
            "size": pa.array(size),
        }
        yield pa.record_batch(
            [*batch.columns, *new_cols.values()], [*batch.schema.names, *new_cols]
        )


def _parent_indices(batch: pa.RecordBatch) -> np.ndarray:
    """Return the row index of each row's parent, or -1 if the parent is not in the batch."""
    string_type = batch["node"].type
    scope_codes = pc.dictionary_encode(batch["scope"]).indices.cast(string_type)
    node_keys, parent_keys = (
        pc.binary_join_element_wise(
            scope_codes, batch[name], pa.scalar(" ", string_type)
        )
        for name in ("node", "parent")
    )
    return pc.index_in(parent_keys, node_keys).fill_null(-1).to_numpy().astype(np.int64)


def _find_roots(
    parent: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's root and the total weight of the path to it. Roots must have weight 0."""
    ancestor = np.where(parent < 0, np.arange(len(parent)), parent)
    for _ in range(len(parent).bit_length()):
        weight = weight + weight[ancestor]
        ancestor = ancestor[ancestor]
    return ancestor, weight


def _subtree_ranges(parent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's preorder rank within its tree and the size of its subtree."""
    num_rows = len(parent)
    size = np.ones(num_rows, dtype=np.int64)
    ancestor = parent
    while (has_ancestor := ancestor >= 0).any():
        size = size + np.bincount(
            ancestor[has_ancestor], size[has_ancestor], num_rows
        ).astype(np.int64)
        ancestor = np.where(has_ancestor, ancestor[ancestor], -1)
    # A row's rank is its parent's rank plus one, plus the subtree sizes of its preceding siblings.
    by_parent = np.argsort(parent, kind="stable")
    prefix_sums = np.cumsum(size[by_parent]) - size[by_parent]
    first_sibling = np.searchsorted(parent[by_parent], parent[by_parent])
    offset = np.empty(num_rows, dtype=np.int64)
    offset[by_parent] = 1 + prefix_sums - prefix_sums[first_sibling]
    return _find_roots(parent, np.where(parent < 0, 0, offset))[1], size
