"""Ratio expressions that handle division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 when `denominator` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded half-even to one decimal; 0 unless `total` > 0."""
    # Scale before dividing so that floating-point error does not affect how exact ties round.
    return F.when(total > 0, F.rint(part * 1000.0 / total) / 10).otherwise(0.0)
