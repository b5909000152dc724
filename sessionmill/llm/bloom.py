"""Bloom filter join that only shuffles rows that may have a match.

The lookup side's join keys are added to a blocked Bloom filter (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Each key sets one bit in each of the eight
64-bit words of a single block. Blocks are stored as rows, so building the filter is an aggregation
and probing it is a single lookup.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.llm.columns import unique_column_name
from sessionmill.sources.scratch import materialize

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored as its non-empty blocks, each a struct of `number` and `words`."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, bits_per_key: int = 16, max_bytes: int = 2**26
    ) -> BlockedBloomFilter:
        """Build a filter from the values in the `key` column.

        The filter is broadcast, so its size is capped at `max_bytes`. Past the cap the false
        positive rate increases, but there are never false negatives.
        """
        size_bytes = min(df.count() * bits_per_key // 8, max_bytes)
        n_blocks = max(size_bytes // _BLOCK_BYTES, 1)
        words = F.array(*map(F.bit_or, _bit_masks(key)))
        blocks_df = df.groupBy(_block_index(key, n_blocks).alias("number")).agg(
            words.alias("words")
        )
        return cls(
            materialize(blocks_df.select(F.struct("*").alias("block"))), n_blocks
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose key may be in the filter and rows whose key definitely is not."""
        block_col_name = unique_column_name(df, "block")
        block = F.col(block_col_name)
        join_condition = block.number == _block_index(key, self.n_blocks)
        probed_df = df.join(
            F.broadcast(self.blocks.toDF(block_col_name)), join_condition, "left"
        )
        bit_checks = [
            block.words[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bit_masks(key))
        ]
        might_contain = F.coalesce(reduce(operator.and_, bit_checks), F.lit(False))
        return probed_df.filter(might_contain).drop(block_col_name), probed_df.filter(
            ~might_contain
        ).drop(block_col_name)


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_masks(key: str) -> list[Column]:
    """Return a single-bit mask for each word, selected by six bits of a secondary hash."""
    secondary_hash = F.xxhash64(key, F.lit(1))
    bit_positions = [
        F.shiftright(secondary_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    ]
    return [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]


def bloom_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: Literal["left", "inner"] = "left",
    bits_per_key: int = 16,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must be unique on `key`.

    Candidate rows go through a shuffle hash join, which eliminates Bloom filter false positives
    and lets adaptive query execution split skewed keys. All other rows skip the shuffle. A left
    join scans `df` twice, so it should be cheap to compute and must be deterministic.
    """
    lookup_df = materialize(lookup_df)
    candidates_df, unmatched_df = BlockedBloomFilter.of(
        lookup_df, key, bits_per_key
    ).split(df, key)
    joined_df = candidates_df.join(lookup_df.hint("shuffle_hash"), key, how)
    return (
        joined_df
        if how == "inner"
        else unmatched_df.unionByName(joined_df, allowMissingColumns=True)
    )
