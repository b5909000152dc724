"""Column expressions for tokenizing text into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercase words (sequences of Unicode letters) in `text`."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0))
