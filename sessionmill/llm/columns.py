"""Column helpers for operators that must accept DataFrames with arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.llm.words import slice_by_size
from sessionmill.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already used in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def text_key(text: Column | str) -> Column:
    """Return a 128-bit digest of the text for use as a join key. Null is treated as empty."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def split_batches(
    batches: Iterable[pa.RecordBatch], text: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices that each hold a few megabytes of the `text` column."""
    for batch in batches:
        start = 0
        for chunk in slice_by_size(batch[text]):
            yield batch.slice(start, len(chunk))
            start += len(chunk)


def apply_text_udf(
    text: Column | str,
    make_func: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Compute one value per text with an Arrow UDF, processing a few megabytes at a time.

    `make_func` is called once per task and returns the function that maps texts to values.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or make_func()
            yield from map(func, slice_by_size(batch))

    return F.arrow_udf(process_batches, result_type)(text)
