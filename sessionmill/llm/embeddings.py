"""Near-duplicate detection for embeddings using a pivot-permutation index.

Each vector's signature is the ordered list of its nearest reference points (pivots). The vector is
added to the posting lists of the first few, and two vectors in a list are a candidate pair if their
signatures share enough pivots. Candidates are verified by double-precision cosine similarity, so
there are no false positives. Each pair is evaluated in only one list, so link counts sum exactly.

Vectors are linked only if they have the same non-null label and the same dimension. Vectors that
are null, empty or zero, or contain a null or non-finite component, are never linked. Every input
row produces an output row, and duplicate rows link to each other. A shared id does not create a
link, and null ids sort last. Empty input produces empty output. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.llm.groups import assign_group_leaders
from sessionmill.operators.components import spanning_stars
from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.shipping import register_pickle_by_value
from sessionmill.sources.scratch import materialize

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class PivotIndex:
    """Pivot-permutation index for generating candidate pairs.

    A signature holds a vector's `described` nearest pivots, of which the first `posted` are
    indexed. A candidate pair must have at least `shared` pivots in common.

    Pivots are random directions. Pivots sampled from the data would concentrate in large clusters
    of near duplicates, whose members would then get different signatures. With random pivots, the
    recall for a pair is independent of the other vectors; by default it exceeds 0.95 at a cosine
    similarity of 0.93. Lower thresholds need more posting lists. Lists with more than `tile_size`
    vectors are searched in tiles.
    """

    n_pivots: int = 1024
    described: int = 12
    posted: int = 6
    shared: int = 3
    tile_size: int = 512
    seed: int = 0

    @classmethod
    def for_size(cls, n_vectors: int) -> PivotIndex:
        """Create an index that balances signature computation against posting list search."""
        return cls(n_pivots=int(np.clip(2 * n_vectors**0.5, 256, 2**14)))

    def pivots(self, dimensions: int) -> np.ndarray:
        """Generate unit pivots, using fewer in low dimensions so close vectors still share them."""
        count = min(self.n_pivots, max(4 * int(dimensions) ** 2, self.described))
        return _l2_normalize(
            np.random.default_rng(self.seed).normal(size=(count, dimensions))
        )

    def permutation(self, vector: Column | str) -> Column:
        """Return the signature of a valid vector: its nearest pivot ids, nearest first."""

        def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                dims = vectors.value_lengths().to_numpy()
                nearest = np.zeros((len(vectors), self.described), np.int32)
                for dim in np.unique(dims):
                    pivots = self.pivots(dim)
                    rows = np.flatnonzero(dims == dim)
                    for chunk in np.array_split(
                        rows, len(rows) * self.n_pivots // 2**21 + 1
                    ):
                        nearest[chunk] = self.nearest(
                            _to_matrix(vectors.take(chunk)), pivots
                        )
                offsets = np.arange(len(vectors) + 1) * self.described
                yield pa.ListArray.from_arrays(offsets, nearest.ravel())

        return F.arrow_udf(compute_signatures, "array<int>")(vector)

    def nearest(self, vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        distances = -(_l2_normalize(vectors) @ pivots.T)
        nearest = np.argpartition(distances, self.described - 1)[:, : self.described]
        order = np.take_along_axis(distances, nearest, axis=1).argsort()
        return np.take_along_axis(nearest, order, axis=1)

    def candidates(self, pivot: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Flag signature pairs that share enough pivots but no posting list before `pivot`."""
        has_min_overlap = (
            _count_shared_pivots(left, right, self.n_pivots) >= self.shared
        )
        earlier_lists = _count_shared_pivots(
            left[:, : self.posted], right[:, : self.posted], pivot
        )
        return has_min_overlap & (earlier_lists == 0)


def embedding_groups(
    df: DataFrame,
    threshold: float = 0.93,
    index: PivotIndex | None = None,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (its component's minimum id) and `kept`.

    If `label` is None, all vectors are compared.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold is a cosine above 0 and below 1")
    df = df.select(id_column, label or F.lit(0), vector).toDF(
        "first", "label", "vector"
    )
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("vector", lambda value: F.abs(value) < float("inf"))
        & F.exists("vector", lambda value: value != 0)
    )
    content_hash = F.struct(
        F.xxhash64("label", "vector"), F.xxhash64(F.lit(1), "vector", "label")
    )
    df = df.withColumn("content", F.when(is_valid, content_hash))
    index = index or PivotIndex.for_size(df.count())

    # Deduplicate exact copies before indexing, keeping their count.
    nodes = materialize(
        df.filter(is_valid)
        .groupBy("content", "label", "vector")
        .agg(F.min("first").alias("first"), F.count("*").alias("copies"))
        .withColumn("pivots", index.permutation("vector"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    matches = materialize(_search_posting_lists(nodes, index, threshold))
    neighbour_counts = matches.groupBy("node").agg(
        F.sum("neighbours").alias("neighbours")
    )
    link_counts = nodes.join(neighbour_counts, "node", "left").select(
        "node",
        "first",
        "content",
        (F.col("copies") - 1 + F.coalesce("neighbours", F.lit(0))).alias("n_links"),
    )
    groups = assign_group_leaders(link_counts, matches.select("node", "least")).drop(
        "first"
    )
    leader = F.coalesce("leader", "first")
    return skew_join_aggregate(
        df.select("first", "content"), groups, ["content"], "left"
    ).select(
        F.col("first").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        leader.alias("component_id"),
        leader.eqNullSafe(F.col("first")).alias("kept"),
    )


def _search_posting_lists(
    nodes: DataFrame, index: PivotIndex, threshold: float
) -> DataFrame:
    """Search the posting lists for matches, returning one row per tile and linked `node`.

    `neighbours` is the node's match count in the tile, and `least` is the minimum node id of its
    connected component in the tile.
    """
    keys = ["label", "size", "pivot"]
    postings = nodes.select(
        "label",
        F.size("vector").alias("size"),
        F.explode(F.slice("pivots", 1, index.posted)).alias("pivot"),
        *("node", "copies", "pivots", "vector"),
    )
    list_sizes = postings.groupBy(*keys).agg(
        F.ceil(F.count("*") / index.tile_size).alias("blocks")
    )
    long_lists = materialize(list_sizes.filter(F.col("blocks") > 1))
    n_blocks = F.coalesce("blocks", F.lit(1))
    tiled = (
        postings.join(long_lists, keys, "left")
        .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, index, threshold)

    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = tiled.repartition(n_partitions, *keys, "low", "high").groupBy(
        *keys, "low", "high"
    )
    return tiles.applyInArrow(search, "node bigint, neighbours bigint, least bigint")


def _search_tile(tile: pa.Table, index: PivotIndex, threshold: float) -> pa.Table:
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    nodes, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    pivots, vectors = (
        _to_matrix(tile[name].combine_chunks()) for name in ("pivots", "vector")
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    candidates = index.candidates(pivot, pivots[left], pivots[right])
    if low == high:
        candidates = np.triu(candidates, 1)

    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    left, right = left[row_mask], right[column_mask]
    similarities = _l2_normalize(vectors[left]) @ _l2_normalize(vectors[right]).T
    adjacency = candidates[row_mask][:, column_mask] & (similarities >= threshold)

    neighbour_counts = np.zeros(len(nodes), np.int64)
    neighbour_counts[left] += adjacency @ copies[right]
    neighbour_counts[right] += copies[left] @ adjacency
    edges = np.nonzero(adjacency)
    members, roots = spanning_stars(left[edges[0]], right[edges[1]])
    min_node = nodes.copy()
    np.minimum.at(min_node, roots, nodes[members])
    min_node[members] = min_node[roots]
    result = pa.table(
        {"node": nodes, "neighbours": neighbour_counts, "least": min_node}
    )
    return result.filter(neighbour_counts > 0)


def _count_shared_pivots(left: np.ndarray, right: np.ndarray, limit: int) -> np.ndarray:
    """Count the pivot ids below `limit` shared by each pair of `left` and `right` rows."""
    membership = np.zeros((limit + 1, len(right)), np.uint8)
    membership[np.minimum(right, limit), np.arange(len(right))[:, None]] = 1
    membership[limit] = 0
    return membership[np.minimum(left, limit)].sum(axis=1, dtype=np.uint8)


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, scaling them first so that squaring cannot overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
