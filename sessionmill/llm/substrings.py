"""Exact substring deduplication: remove long word sequences that occur more than once in a corpus.

A word is removed if it is part of a sequence of `min_words` words that also starts at another
position, in the same document or a different one. All occurrences are removed, and all are
detected on the original input. Words are compared exactly; whitespace between them is ignored.

Null, empty and short texts have no repeats and are left unchanged. Long texts are not truncated.
Ids are ignored, so duplicate rows count as copies of each other. Empty input produces empty output.
Other columns pass through, except that output columns overwrite input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.llm.bloom import bloom_join
from sessionmill.llm.columns import text_key, unique_column_name
from sessionmill.llm.repeat_sieve import find_candidate_passages
from sessionmill.llm.suffix_trees import find_repeated_suffixes
from sessionmill.llm.words import Words, lengths_to_bounds, split_bytes, merge_spans
from sessionmill.operators.shipping import register_pickle_by_value
from sessionmill.sources.scratch import materialize, materialized

register_pickle_by_value(__name__)


def find_repeats(
    docs: DataFrame, min_words: int = 35, text: str = "text", group_size: int = 2**15
) -> DataFrame:
    """Return `text_key` and `repeats` for each distinct text that contains a repeat.

    `repeats` is an array of spans of word offsets from `start` to `stop` (exclusive). Each span is
    a maximal repeat, or several repeats merged because their windows start at consecutive words.
    """
    with _eager_shuffle_cleanup(docs.sparkSession):
        candidates = find_candidate_passages(
            docs.select(F.col(text).alias("text")), min_words
        )
        keyed_df = candidates.withColumn(
            "passage_key", text_key(F.col("passage").cast("string"))
        )
        with materialized(keyed_df) as passages, materialized(
            _deduplicate_passages(passages)
        ) as distinct_passages:
            repeated_suffixes = find_repeated_suffixes(
                distinct_passages, min_words, group_size
            )
            return materialize(
                _repeats_per_text(
                    passages, distinct_passages, repeated_suffixes, min_words
                )
            )


def remove_repeats(
    docs: DataFrame,
    min_words: int = 35,
    text: str = "text",
    report: str | None = None,
    group_size: int = 2**15,
) -> DataFrame:
    """Remove each repeated span from the texts, along with the whitespace on one side of it.

    If set, `report` names an extra output column: a struct of `n_words` (the input word count) and
    `n_removed`.
    """
    key_col, spans_col, cleaned_col = (
        unique_column_name(docs, name) for name in ("key", "spans", "cut")
    )
    repeats = find_repeats(docs, min_words, text, group_size).toDF(key_col, spans_col)
    joined_df = bloom_join(docs.withColumn(key_col, text_key(text)), repeats, key_col)
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    )
    report_columns = {report: F.col(cleaned_col).dropFields("text")} if report else {}
    result = joined_df.withColumn(cleaned_col, remove_spans_udf(text, spans_col))
    return result.withColumns({text: F.col(cleaned_col).text, **report_columns}).drop(
        key_col, spans_col, cleaned_col
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files once a result is materialized, instead of at a later GC."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _repeats_per_text(
    passages: DataFrame,
    distinct_passages: DataFrame,
    repeated_suffixes: DataFrame,
    min_words: int,
) -> DataFrame:
    occurrences = passages.select("passage_key", "text_key", "start").distinct()
    starts = F.flatten(F.collect_list("starts")).alias("starts")
    spans = (
        repeated_suffixes.groupBy("passage_id")
        .agg(starts)
        .select(
            "passage_id", _merge_consecutive_windows("starts", min_words).alias("spans")
        )
        .join(distinct_passages.select("passage_id", "passage_key"), "passage_id")
    )

    def to_text_offsets(span: Column) -> Column:
        return F.struct(
            *[
                (F.col("start") + span[field]).alias(field)
                for field in ("start", "stop")
            ]
        )

    repeats = F.array_sort(
        F.flatten(F.collect_list(F.transform("spans", to_text_offsets)))
    )
    return (
        occurrences.join(spans, "passage_key")
        .groupBy("text_key")
        .agg(repeats.alias("repeats"))
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Deduplicate passages, count their `copies` and co-locate those likely to share suffixes."""
    n_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        passages.groupBy("minimizer", "passage_key", "passage")
        .agg(F.count("*").alias("copies"))
        .repartitionByRange(n_partitions, "minimizer", "passage_key")
        .sortWithinPartitions("minimizer", "passage_key")
        .withColumn("passage_id", F.monotonically_increasing_id())
    )


def _merge_consecutive_windows(starts: Column | str, window_size: int) -> Column:
    """Convert the windows at `starts` to spans, merging those that start at consecutive words."""

    def merge_windows(start_lists: pa.Array) -> pa.Array:
        row_bounds = np.arange(len(start_lists) + 1) << 32
        positions = (
            row_bounds[start_lists.value_parent_indices().to_numpy()]
            + start_lists.flatten().to_numpy()
        )
        run_starts, run_stops = merge_spans(positions, positions + 1, row_bounds)
        endpoints = [run_starts % 2**32, run_stops % 2**32 + window_size - 1]
        spans = pa.StructArray.from_arrays(endpoints, ["start", "stop"])
        return pa.ListArray.from_arrays(np.searchsorted(run_starts, row_bounds), spans)

    return F.arrow_udf(merge_windows, "array<struct<start: bigint, stop: bigint>>")(
        starts
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    word_offsets = words.first[spans.value_parent_indices().to_numpy()]
    starts, stops = (
        word_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    starts, stops = merge_spans(starts, stops, words.first)
    text_indices = np.searchsorted(words.first, starts, "right") - 1
    # Remove the whitespace before each span, or the whitespace after it if it starts the text.
    at_text_start = starts == words.first[text_indices]
    at_text_end = stops == words.first[text_indices + 1]
    next_starts = np.where(
        at_text_end,
        words.bounds[text_indices + 1],
        words.starts.take(stops, mode="clip"),
    )
    byte_starts = np.where(
        at_text_start, words.bounds[text_indices], words.stops[starts - 1]
    )
    byte_stops = np.where(at_text_start, next_starts, words.stops[stops - 1])

    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_stops]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    cleaned = split_bytes(
        words.data[keep_mask],
        words.bounds - lengths_to_bounds(byte_stops - byte_starts)[span_bounds],
    )
    cleaned = pc.if_else(
        texts.is_null(), None, cleaned.cast(pa.binary()).view(pa.string())
    )
    n_removed = np.diff(lengths_to_bounds(stops - starts)[span_bounds])
    field_names = ["text", "n_words", "n_removed"]
    return pa.StructArray.from_arrays([cleaned, words.counts, n_removed], field_names)
