"""Select rows by sort order: the first row per key, or the top N overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Spark also applies the one-row limit before the shuffle, so a hot key shuffles only one row per
    input task. Unlike aggregating over a struct, this allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    rank_col = "_place".ljust(
        max(map(len, df.columns)) + 1, "_"
    )  # Pad to avoid name collisions.
    return (
        df.withColumn(rank_col, row_number).filter(F.col(rank_col) == 1).drop(rank_col)
    )


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest `order_col` value for each key."""
    return first_per_key(df, key_cols, F.desc(order_col))


def sort_descending(
    df: DataFrame, sort_col: str, limit: int | None = None
) -> DataFrame:
    """Sort by `sort_col` in descending order, optionally keeping only the first `limit` rows.

    The other columns break ties, ascending with nulls last, so that both the order and the rows
    kept are deterministic regardless of partitioning.
    """
    tiebreakers = [F.asc_nulls_last(name) for name in df.columns if name != sort_col]
    sorted_df = df.orderBy(F.desc_nulls_last(sort_col), *tiebreakers)
    return sorted_df if limit is None else sorted_df.limit(limit)
