"""Skew-tolerant joins between a DataFrame and its per-key aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate that has one row per key, splitting hot keys across tasks.

    By default Spark reuses the aggregate's partitioning, which prevents skew join optimization and
    sends all rows of a hot key to one task. Rebalancing the aggregate first gives each side its
    own shuffle. Adaptive query execution (AQE) can then split skewed partitions, or broadcast the
    aggregate if runtime statistics show it is small.
    """
    return df.join(agg_df.hint("rebalance"), list(join_keys), how)
