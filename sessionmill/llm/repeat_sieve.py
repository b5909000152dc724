"""Prefilter a corpus to the passages that may contain repeats before building suffix trees.

Most suffixes become unique after a few words, and shuffling each one with its words would move
dozens of times the corpus size. Two suffixes that match over a whole window also share the minimum
n-gram hash in that window (its minimizer; Schleimer, Wilkerson and Aiken, "Winnowing", 2003). A
suffix whose minimizer occurs only once therefore cannot start a repeated window, and only those are
dropped. Many false positives that share just an n-gram remain; the suffix trees verify them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.llm.bloom import bloom_join
from sessionmill.llm.columns import split_batches, text_key
from sessionmill.llm.words import Phrases, Words, merge_spans
from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.shipping import register_pickle_by_value
from sessionmill.sources.scratch import materialized

register_pickle_by_value(__name__)


def find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return passages that cover every repeated span of `window` words in the `text` column.

    Each row has the document's `text_key`, the `start` word offset and the whitespace-normalized
    `passage`. Each window of a document appears in at most one passage. Similar passages tend to
    have the same `minimizer`.
    """

    def compute_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _minimizer_runs(batch, window) for batch in split_batches(batches, "text")
        )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_passages(batch, window) for batch in split_batches(batches, "text")
        )

    # A 64-bit hash is sufficient here, since collisions can only add false positives.
    docs = docs.select(F.xxhash64("text").alias("owner"), "text")
    schema = "minimizer bigint, places int, owner bigint, first int, stop int"
    with materialized(docs.mapInArrow(compute_runs, schema)) as runs:
        minimizer_counts = runs.groupBy("minimizer").agg(
            F.sum("places").alias("places")
        )
        repeated = minimizer_counts.filter(F.col("places") > 1).select("minimizer")
        candidates = skew_join_aggregate(runs, repeated, ["minimizer"], "left_semi")
        doc_runs = F.collect_set(F.struct("first", "stop", "minimizer")).alias("runs")
        matched_docs = bloom_join(
            docs, candidates.groupBy("owner").agg(doc_runs), "owner", "inner"
        )
    return matched_docs.select(
        text_key("text").alias("text_key"), "text", "runs"
    ).mapInArrow(
        extract_passages,
        "text_key binary, start bigint, minimizer bigint, passage binary",
    )


def _minimizer_runs(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return one row per run of consecutive windows with the same minimizer.

    `places` counts the distinct positions of the minimizer within the run.
    """
    words = Words(batch["text"])
    text_idx, starts = words.windows(window)
    ngram_size = (window + 1) // 2
    min_hash, min_pos = _sliding_minimum(
        words.rolling_hashes(ngram_size), window - ngram_size + 1
    )
    min_hash = min_hash[starts]
    min_pos = min_pos[starts]
    offset = (starts - words.first[text_idx]).astype(np.int32)
    is_run_start = (offset == 0) | (min_hash != np.roll(min_hash, 1))
    run_id = np.cumsum(is_run_start) - 1
    occurrences = np.bincount(run_id[is_run_start | (min_pos != np.roll(min_pos, 1))])
    return pa.record_batch(
        {
            "minimizer": min_hash[is_run_start],
            "places": occurrences.astype(np.int32),
            "owner": batch["owner"].take(text_idx[is_run_start]),
            "first": offset[is_run_start],
            "stop": offset[np.roll(is_run_start, -1)] + 1,
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of each sliding window of `width` values and its leftmost position."""
    positions = np.arange(len(values), dtype=np.int32)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        positions = np.where(
            values[step:] < values[:-step], positions[step:], positions[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        covered += step
    return values, positions


def _extract_passages(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words(batch["text"])
    row_idx = batch["runs"].value_parent_indices().to_numpy()
    start, stop, minimizer = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    stop = np.minimum(stop, words.counts[row_idx] - window + 1)
    valid = start < stop
    run_start = (words.first[row_idx] + start)[valid]
    run_stop = (words.first[row_idx] + stop)[valid]
    start, stop = merge_spans(run_start, run_stop, words.first)
    min_hash = np.full(len(start), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hash, np.searchsorted(start, run_start, "right") - 1, minimizer[valid]
    )
    text_idx = np.searchsorted(words.first, start, "right") - 1
    return pa.record_batch(
        {
            "text_key": batch["text_key"].take(text_idx),
            "start": start - words.first[text_idx],
            "minimizer": min_hash,
            "passage": pa.array(
                Phrases(words).texts(start, stop + window - 1), pa.binary()
            ),
        }
    )
