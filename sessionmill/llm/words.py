"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts.

A word is a run of bytes other than ASCII whitespace. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from sessionmill.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches the seed of Spark's xxhash64, so that these hashes can be reproduced in SQL.
HASH_SEED = 42
_ODD_MULTIPLIER = 0x2545F4914F6CDD1D
# Hashing is vectorized for words up to this many bytes; the few longer ones are hashed in a loop.
_SHORT_WORD_BYTES = 64


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split `data` at `bounds` into a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def slice_by_size(texts: pa.Array, target_bytes: int = 2**21) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `target_bytes` each, without splitting any text."""
    end_offsets = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    slice_starts = np.flatnonzero(np.diff(end_offsets // target_bytes, prepend=-1))
    for start, stop in pairwise([*slice_starts, len(texts)]):
        yield texts[start:stop]


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` between each pair of consecutive bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def merge_spans(
    starts: np.ndarray, stops: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans and merge those that overlap or are adjacent, except at `boundaries`."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_new_span = (starts > np.roll(max_stops, 1)) | np.isin(starts, boundaries)
    is_new_span[:1] = True
    return starts[is_new_span], max_stops[np.roll(is_new_span, -1)]


def dense_codes(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode `values` as consecutive integer codes starting at 0."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _ODD_MULTIPLIER
    values ^= values >> 32
    values *= _ODD_MULTIPLIER
    values ^= values >> 29
    return values


class Words:
    """The words of a batch of texts, indexed across the batch. Text `i` starts at `first[i]`."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.bounds = text_bytes(texts)
        self._solid = ~is_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._solid[1:] & self._solid[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(self._solid & ~continues_word[:-1])
        self.stops = np.flatnonzero(self._solid & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    def array(self) -> pa.Array:
        return split_bytes(
            self.data[self._solid], lengths_to_bounds(self.stops - self.starts)
        )

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram within a single text."""
        ngram_counts = np.maximum(self.counts - n + 1, 0)
        return np.repeat(np.arange(len(ngram_counts)), ngram_counts), concat_ranges(
            self.first[:-1], ngram_counts
        )

    def rolling_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, ignoring text boundaries."""
        hashes, window_size = self._hashes, 1
        while window_size < n:
            step = min(window_size, n - window_size)
            hashes = _mix64(hashes[:-step]) + hashes[step:]
            window_size += step
        return hashes.view(np.int64)

    @cached_property
    def _hashes(self) -> np.ndarray:
        """The hash of each full word, computed in 8-byte chunks."""
        lengths = self.stops - self.starts
        chunks = np.ndarray(len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1)

        def read_chunk(words: np.ndarray | slice, offset: int) -> np.ndarray:
            excess_bits = 8 * np.maximum(offset + 8 - lengths[words], 0)
            return chunks[self.starts[words] + offset] << excess_bits.view(np.uint64)

        hashes = _mix64(
            lengths.view(np.uint64) * _ODD_MULTIPLIER ^ read_chunk(slice(None), 0)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            hashes[pending] = _mix64(hashes[pending] ^ read_chunk(pending, offset))
            pending = pending[lengths[pending] > offset + 8]
        spans = map(slice, self.starts[pending].tolist(), self.stops[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxh64_intdigest(self.data[span]) for span in spans), np.uint64
        )
        return hashes


class Phrases:
    """Sequences of consecutive words, joined by single spaces."""

    def __init__(self, words: Words) -> None:
        all_words = pa.LargeListArray.from_arrays([0, len(words.starts)], words.array())
        self._line = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[
            0
        ].as_py()
        self._at = lengths_to_bounds(words.stops - words.starts + 1)

    def texts(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the phrase for each word index range `[start, stop)`."""
        spans = map(
            slice, memoryview(self._at[starts]), memoryview(self._at[stops] - 1)
        )
        return map(self._line.__getitem__, spans)

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the unsigned XXH64 hash of the phrase for each word index range."""
        hashes = (
            xxh64_intdigest(text, HASH_SEED) for text in self.texts(starts, stops)
        )
        return np.fromiter(hashes, np.uint64, len(starts))
