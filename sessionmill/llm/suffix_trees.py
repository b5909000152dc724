"""Distributed construction of a word-level suffix tree as many small subtrees.

Suffixes are partitioned by variable-length prefixes. A hot prefix (one shared by too many suffixes)
is replaced by longer ones, and the resulting subtrees are assigned to groups that fit in a task's
memory (vertical partitioning, as in Mansour et al., "ERA", PVLDB 5(1), 2011). Each group is built
top-down, using word ranges that widen as branches are pruned (ERA's elastic range). Internal nodes
at or below the target depth correspond to repeats, so construction stops at that depth: the leaves
under the remaining active nodes are the positions where repeats occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.llm.columns import split_batches
from sessionmill.llm.words import (
    Phrases,
    Words,
    lengths_to_bounds,
    split_bytes,
    dense_codes,
)
from sessionmill.operators.shipping import register_pickle_by_value
from sessionmill.sources.scratch import materialize

register_pickle_by_value(__name__)

# Maximum number of hot prefixes per prefix length, which bounds the data sent to each task.
_MAX_HOT_PREFIXES = 2**22
_LEAF_DTYPE = np.dtype(
    [("passage_id", "<i8"), ("start", "<i4"), ("label", "<i4"), ("repeated", "?")]
)
_BLOCK_TYPE = pa.struct(
    {"group": pa.int64(), "leaves": pa.binary(), "labels": pa.binary()}
)


def find_repeated_suffixes(
    passages: DataFrame, depth: int, group_size: int = 2**15, n_passes: int = 2
) -> DataFrame:
    """Find the suffixes that share their first `depth` words with another suffix.

    `passages` is a materialized DataFrame with `passage_id`, `passage` (words separated by single
    spaces) and `copies` (its occurrence count). The result has `passage_id` and `starts`, and may
    contain several rows per passage. Each task builds trees over about `group_size` suffixes at a
    time. The suffixes and their words are many times larger than the passages, so the groups are
    shuffled and built in `n_passes` separate passes.
    """
    n_spaces = F.length("passage") - F.octet_length(F.replace("passage", F.lit(" ")))
    n_suffixes = passages.agg(F.sum(n_spaces + 2 - depth)).first()[0] or 0
    n_groups = n_suffixes // group_size + 1
    hot_threshold = max(group_size // 2, n_suffixes // _MAX_HOT_PREFIXES, 1)
    hot_prefixes = _find_hot_prefixes(passages, depth, hot_threshold)
    n_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_group(group: pa.Table) -> pa.Table:
        return _build_subtrees(group, depth)

    def run_pass(group_ids: range) -> DataFrame:
        def partition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _partition_suffixes(rows, depth, hot_prefixes, group_ids)
                for rows in split_batches(batches, "passage")
            )

        blocks_df = passages.mapInArrow(
            partition_batches, "group bigint, leaves binary, labels binary"
        )
        grouped = blocks_df.repartition(
            max(n_partitions, len(group_ids) // 8), "group"
        ).groupBy("group")
        return materialize(
            grouped.applyInArrow(build_group, "passage_id bigint, starts array<int>")
        )

    pass_results = [
        run_pass(range(i, n_groups, n_passes)) for i in range(min(n_passes, n_groups))
    ]
    return reduce(DataFrame.union, pass_results)


def _prefix_lengths(depth: int) -> list[int]:
    """Return prefix lengths in words: successive powers of 6 from 1, capped at `depth`."""
    return sorted({min(6**power, depth) for power in range(depth.bit_length() + 1)})


def _find_hot_prefixes(
    passages: DataFrame, depth: int, threshold: int
) -> list[np.ndarray]:
    """Return, per prefix length, the hashes of prefixes shared by over `threshold` suffixes."""
    hot_prefixes: list[np.ndarray] = []

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_batches(batches, "passage"):
            words = Words(rows["passage"])
            prefixes, hot_levels = _assign_prefixes(
                words, words.windows(depth)[1], depth, hot_prefixes
            )
            prefix_counts = np.unique(
                prefixes[hot_levels == len(hot_prefixes)], return_counts=True
            )
            yield pa.record_batch(list(prefix_counts), ["prefix", "suffixes"])

    for _ in _prefix_lengths(depth):
        partial_counts = passages.select("passage").mapInArrow(
            count_prefixes, "prefix bigint, suffixes bigint"
        )
        total_counts = partial_counts.groupBy("prefix").agg(
            F.sum("suffixes").alias("suffixes")
        )
        hot_hashes = (
            total_counts.filter(F.col("suffixes") > threshold)
            .toArrow()["prefix"]
            .to_numpy()
        )
        if not len(hot_hashes):
            break
        hot_prefixes.append(hot_hashes)
    return hot_prefixes


def _assign_prefixes(
    words: Words, first: np.ndarray, depth: int, hot_prefixes: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's shortest prefix not known to be hot, and its count of known hot ones."""
    prefixes, hot_levels = np.zeros((2, len(first)), np.int64)
    active = np.arange(len(first))
    for length, hot_hashes in zip(_prefix_lengths(depth), [*hot_prefixes, ()]):
        starts = first[active]
        if length < depth:
            # These hashes are only used for group assignment, so collisions don't affect the result.
            prefixes[active] = words.rolling_hashes(length)[starts]
        elif len(starts):
            prefixes[active] = (
                Phrases(words).hashes(starts, starts + depth).view(np.int64)
            )
        active = active[np.isin(prefixes[active], hot_hashes)]
        hot_levels[active] += 1
    return prefixes, hot_levels


def _partition_suffixes(
    rows: pa.RecordBatch,
    depth: int,
    hot_prefixes: Sequence[np.ndarray],
    group_ids: range,
) -> pa.RecordBatch:
    """Return a row per non-empty group in `group_ids`, with suffix positions and distinct labels."""
    words = Words(rows["passage"])
    phrases = Phrases(words)
    passage_indices, starts = words.windows(depth)
    prefixes, hot_levels = _assign_prefixes(words, starts, depth, hot_prefixes)
    leaves = np.empty(len(starts), _LEAF_DTYPE)
    leaves["passage_id"] = rows["passage_id"].to_numpy()[passage_indices]
    leaves["start"] = starts - words.first[passage_indices]
    leaves["repeated"] = rows["copies"].to_numpy()[passage_indices] > 1
    # A prefix still hot at full depth is a known repeat, so its leaves can be salted across groups.
    is_hot = hot_levels == len(_prefix_lengths(depth))
    leaves["repeated"][is_hot] = True
    prefixes[is_hot] ^= leaves["passage_id"][is_hot]

    assigned_groups = prefixes % group_ids.stop
    order = np.flatnonzero(assigned_groups % group_ids.step == group_ids.start)
    order = order[np.argsort(assigned_groups[order], kind="stable")]
    distinct_groups, bounds = np.unique(assigned_groups[order], return_index=True)
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = []
    for group_id, members in zip(distinct_groups.tolist(), np.split(order, bounds[1:])):
        label_to_id: dict[bytes, int] = {}
        group_leaves = leaves[members]
        labels = phrases.texts(starts[members], starts[members] + depth)
        group_leaves["label"] = [
            label_to_id.setdefault(label, len(label_to_id)) for label in labels
        ]
        blocks.append(
            (
                group_id,
                compress(group_leaves.tobytes()),
                compress(b" ".join(label_to_id)),
            )
        )
    return pa.RecordBatch.from_struct_array(pa.array(blocks, _BLOCK_TYPE))


def _build_subtrees(group: pa.Table, depth: int) -> pa.Table:
    """Extend a group's subtrees by 1, 2, 4, ... words, pruning every branch with a single leaf."""
    decompress = zstandard.ZstdDecompressor().decompress
    blocks = [
        np.frombuffer(decompress(block), _LEAF_DTYPE)
        for block in group["leaves"].to_pylist()
    ]
    leaves = np.concatenate(blocks)
    label_offsets = lengths_to_bounds(
        np.array([block["label"].max() + 1 for block in blocks])
    )[:-1]
    label_ids = leaves["label"] + np.repeat(label_offsets, list(map(len, blocks)))
    weights = np.bincount(label_ids, leaves["repeated"] + 1)

    n_levels = depth.bit_length()
    edges = _split_edge_labels(
        map(decompress, group["labels"].to_pylist()),
        depth,
        2 ** np.arange(n_levels) - 1,
    )
    active_labels = np.arange(len(weights))
    node_ids = np.zeros(len(weights), np.int64)
    for level in range(n_levels):
        edge_ids = dense_codes(edges.take(active_labels * n_levels + level))
        child_ids = dense_codes(node_ids * len(weights) + edge_ids)
        is_internal = np.bincount(child_ids, weights[active_labels])[child_ids] > 1
        active_labels = active_labels[is_internal]
        node_ids = child_ids[is_internal]

    repeated_leaves = leaves[np.isin(label_ids, active_labels)]
    repeated_leaves = repeated_leaves[np.argsort(repeated_leaves["passage_id"])]
    passage_ids, bounds = np.unique(repeated_leaves["passage_id"], return_index=True)
    starts = pa.ListArray.from_arrays(
        np.append(bounds, len(repeated_leaves)), repeated_leaves["start"].copy()
    )
    return pa.table({"passage_id": passage_ids, "starts": starts})


def _split_edge_labels(
    blocks: Iterable[bytes], depth: int, split_points: np.ndarray
) -> pa.Array:
    """Split each `depth`-word label in `blocks`, in order, before the words at `split_points`."""
    data = np.frombuffer(b" ".join([b"", *blocks, b""]), np.uint8)
    space_offsets = np.flatnonzero(data == ord(" "))
    return split_bytes(
        data,
        np.append(
            space_offsets[:-1].reshape(-1, depth)[:, split_points], space_offsets[-1]
        ),
    )
