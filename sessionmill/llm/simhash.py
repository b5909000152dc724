"""Near-duplicate detection with SimHash and a meet-in-the-middle Hamming distance search.

Two fingerprints differ in at most 2r bits if and only if flipping up to r bits of each can make
them equal. Each distinct fingerprint therefore emits all variants in its Hamming ball of half the
maximum distance. The variants are shuffled, and collisions become edges. No match is missed.

A text with fewer words than a shingle is treated as one shingle. Null and blank texts have
fingerprint zero and are matched like any other. Long texts are not truncated. A tied vote leaves a
bit at 0. Every row gets a result, including duplicates. Sharing an id does not link rows, and null
ids sort last. Empty input produces empty output. Other columns are ignored, whatever their names.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.llm.bloom import bloom_join
from sessionmill.llm.columns import apply_text_udf, text_key, unique_column_name
from sessionmill.llm.groups import assign_group_leaders
from sessionmill.llm.words import Phrases, Words, concat_ranges
from sessionmill.operators.components import spanning_stars
from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.ranking import first_per_key
from sessionmill.operators.shipping import register_pickle_by_value
from sessionmill.sources.scratch import materialize

register_pickle_by_value(__name__)

_FINGERPRINT_BITS = 64
_SHUFFLE_WIDTHS = (8, 10, 12, 14, 16, 20, 24, 32, 40, 48, 56, 63)


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text after ASCII lowercasing.

    A bit is set if it is set in the XXH64 hashes of more than half of the text's shingles.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        words = Words(pc.ascii_lower(texts))
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
        starts = concat_ranges(words.first[:-1], shingle_counts)
        stops = np.minimum(starts + shingle_words, words.first[text_indices + 1])
        hashes = Phrases(words).hashes(starts, stops).astype("<u8")
        # Deriving bit counts from a histogram of each byte takes 8 passes instead of 64.
        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1
        ).astype(float)
        bit_counts = [
            np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(
            np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")
        )

    return apply_text_udf(text, lambda: compute_simhash, "bigint")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (its connected component's min id)."""
    node = fingerprint(text, shingle_words).alias("node")
    fingerprints = materialize(docs.select(F.col(id_column).alias("first"), node))
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("first").alias("first")))
    leaders = assign_group_leaders(
        nodes, link_similar_fingerprints(nodes.select("node"), max_distance)
    )
    grouped_df = skew_join_aggregate(fingerprints, leaders.drop("first"), ["node"])
    return grouped_df.select("first", "node", "leader").toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest id."""
    key_col = unique_column_name(docs, "key")
    keep_col = unique_column_name(docs, "stays")
    row_key = F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).alias("id"),
        text_key(text).alias("text"),
    )
    node = fingerprint(text, shingle_words).alias("node")
    fingerprints = materialize(
        docs.select(row_key.alias(key_col), node).groupBy(key_col, "node").count()
    )
    nodes = materialize(fingerprints.groupBy("node").agg(F.min(key_col).alias("first")))
    leaders = assign_group_leaders(
        nodes, link_similar_fingerprints(nodes.select("node"), max_distance)
    )
    duplicate_flags = (
        skew_join_aggregate(fingerprints, leaders, ["node"])
        .withColumn(keep_col, F.col(key_col) == F.col("leader"))
        .filter(~F.col(keep_col) | (F.col("count") > 1))
    )
    flagged_df = bloom_join(
        docs.withColumn(key_col, row_key),
        duplicate_flags.select(key_col, keep_col),
        key_col,
    )
    deduplicated_leaders = first_per_key(
        flagged_df.filter(F.col(keep_col)), [key_col], F.col(key_col)
    )
    return (
        flagged_df.filter(F.col(keep_col).isNull())
        .union(deduplicated_leaders)
        .drop(key_col, keep_col)
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, bucket_size: int = 2**14
) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within `max_distance`.

    `fingerprints` must be a single column of distinct fingerprints.

    The shuffle key is a variant's low bits. Variants of one fingerprint that share a key are
    shuffled as a single row and expanded afterwards: at distance 4 with an 8-bit key, 37 rows
    represent all 2,081 variants. The key is widened until at most `bucket_size` fingerprints share
    any value, which bounds the size of each task regardless of skew.
    """
    fingerprints = fingerprints.toDF("print")
    radius = (max_distance + 1) // 2
    width = _choose_shuffle_width(fingerprints, bucket_size)
    low_masks = F.lit(_hamming_ball(range(width), radius).astype(np.int64))
    variants = fingerprints.select("print", F.explode(low_masks).alias("flips")).select(
        "print",
        F.col("print").bitwiseXOR(F.col("flips")).bitwiseAND(2**width - 1).alias("low"),
    )
    high_masks = [
        _hamming_ball(range(width, _FINGERPRINT_BITS), r) for r in range(radius + 1)
    ]

    def link_bucket(bucket: pa.Table) -> pa.Table:
        members = np.sort(bucket["print"].to_numpy().view(np.uint64))
        low_flips = (members ^ np.uint64(bucket["low"][0].as_py())) & np.uint64(
            2**width - 1
        )
        remaining_radius = radius - np.bitwise_count(low_flips)
        balls = [
            (np.flatnonzero(remaining_radius == r), masks)
            for r, masks in enumerate(high_masks)
        ]
        left, right = _find_collisions(
            members, members ^ low_flips, balls, max_distance, width
        )
        return pa.table(
            [members[left].view(np.int64), members[right].view(np.int64)], ["a", "b"]
        )

    # Rows are small but expensive to process, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = variants.repartition(n_partitions, "low").groupBy("low")
    # Materialize the edges so the next Python step doesn't need a second Python worker per task.
    return materialize(buckets.applyInArrow(link_bucket, "a bigint, b bigint"))


def _hamming_ball(bits: range, radius: int) -> np.ndarray:
    """Return all bitmasks with at most `radius` of the given bits set."""
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _choose_shuffle_width(fingerprints: DataFrame, bucket_size: int) -> int:
    total = fingerprints.count()
    for width in _SHUFFLE_WIDTHS:
        if total <= bucket_size << width:
            bucket_counts = fingerprints.groupBy(
                F.col("print").bitwiseAND(2**width - 1)
            ).count()
            if bucket_counts.filter(F.col("count") > bucket_size).isEmpty():
                break
    return width


def _find_collisions(
    fingerprints: np.ndarray,
    centres: np.ndarray,
    balls: list[tuple[np.ndarray, np.ndarray]],
    max_distance: int,
    bit: int,
    max_variants: int = 2**20,
) -> tuple[np.ndarray, np.ndarray]:
    """Return distance-verified edges between indices of `fingerprints` whose variants collide.

    Each item in `balls` pairs indices into `centres` with the XOR masks that generate their
    variants. If there are too many variants to sort at once, they are split recursively on `bit`.
    """
    if (
        bit < _FINGERPRINT_BITS
        and sum(len(indices) * len(masks) for indices, masks in balls) > max_variants
    ):
        partial_edges = [
            _find_collisions(
                fingerprints, centres, half, max_distance, bit + 1, max_variants
            )
            for half in _split_by_bit(centres, balls, bit)
        ]
        return spanning_stars(*map(np.concatenate, zip(*partial_edges)))
    variants = np.concatenate(
        [(centres[indices, None] ^ masks).ravel() for indices, masks in balls]
    )
    sources = np.concatenate(
        [np.repeat(indices, len(masks)) for indices, masks in balls]
    )
    order = np.argsort(variants)
    duplicate_positions = np.flatnonzero(np.diff(variants[order]) == 0)
    colliding = order[np.union1d(duplicate_positions, duplicate_positions + 1)]
    variants = variants[colliding]
    sources = sources[colliding]
    # Pair each source fingerprint with the one nearest to the variant, rather than with all others.
    order = np.lexsort(
        [sources, np.bitwise_count(variants ^ fingerprints[sources]), variants]
    )
    variants = variants[order]
    sources = sources[order]
    nearest = sources[np.searchsorted(variants, variants)]
    left, right = np.divmod(
        np.unique(sources * len(fingerprints) + nearest), len(fingerprints)
    )
    is_match = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    return spanning_stars(left[is_match], right[is_match])


def _split_by_bit(
    centres: np.ndarray, balls: list[tuple[np.ndarray, np.ndarray]], bit: int
) -> list[list]:
    """Partition the variants into at most two lists of Hamming balls by their value at `bit`."""
    halves: list[list] = [[], []]
    for indices, masks in balls:
        for centre_bit, mask_bit in ((0, 0), (0, 1), (1, 0), (1, 1)):
            subset = (
                indices[centres[indices] >> bit & 1 == centre_bit],
                masks[masks >> bit & 1 == mask_bit],
            )
            if all(map(len, subset)):
                halves[centre_bit ^ mask_bit].append(subset)
    return list(filter(None, halves))
