"""Deterministic train/test split of sessions for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session ids end in a random hexadecimal digit, so these suffixes give a stable 25% holdout.
HOLDOUT_SUFFIXES = ("0", "1", "2", "3")


def assign_split(session_id: Column | str) -> Column:
    """Return 'test' for a held-out session and 'train' otherwise."""
    return F.when(
        F.right(session_id, F.lit(1)).isin(*HOLDOUT_SUFFIXES), "test"
    ).otherwise("train")
