"""Shared utilities for byte-level tokenization operators.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, the format that
training data loaders memory-map from disk. `unpack_ids` converts such a value to a Spark array.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionmill.llm.words import split_bytes, is_space, text_bytes
from sessionmill.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")
# Non-ASCII Unicode whitespace code points.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _UNICODE_SPACES
]

# Maps an array of byte strings to an array with the token ids of each string.
Encoder = Callable[[pa.Array], pa.Array]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`.

    Only the driver needs the file; operators serialize its contents with their tasks.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def unpack_ids(ids: Column | str) -> Column:
    """Convert packed binary token ids to an array of integers."""
    hex_ids = F.regexp_extract_all(F.hex(ids), F.lit(".{8}"), 0)
    return F.transform(
        hex_ids,
        lambda hex_id: F.conv(
            F.regexp_replace(hex_id, "(..)" * 4, "$4$3$2$1"), 16, 10
        ).cast("int"),
    )


def pack_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive bounds into one binary value."""
    return split_bytes(ids.astype(ID_TYPE), bounds.astype(np.int64) * ID_TYPE.itemsize)


def concat_binary_runs(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive bounds."""
    runs = pa.LargeListArray.from_arrays(bounds, values)
    return pc.binary_join(runs, pa.scalar(b"", pa.large_binary()))


class CachingEncoder:
    """Wrap an encoder so it only runs on cache misses. The cache is cleared when it is full."""

    def __init__(self, encode: Encoder, max_bytes: int = 2**25) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._values = self._ids = pa.array([], pa.large_binary())

    def __call__(self, values: pa.Array) -> pa.Array:
        if self._values.nbytes + self._ids.nbytes > self._max_bytes:
            self._values = self._ids = pa.array([], pa.large_binary())
        n_cached = len(self._values)
        dict_encoded = pa.concat_arrays([self._values, values]).dictionary_encode()
        self._values = dict_encoded.dictionary
        if len(self._values) > n_cached:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(self._values[n_cached:])]
            )
        return self._ids.take(dict_encoded.indices[n_cached:])


def make_wordwise_encoder(encode: Encoder) -> Encoder:
    """Return a text encoder that encodes and caches distinct words with their leading whitespace.

    The pre-tokenization pattern of byte-level vocabularies never groups whitespace with the
    preceding character, so the ids are identical to those from encoding each text whole. Null is
    treated as empty.
    """
    cached_encode = CachingEncoder(encode)

    def encode_texts(texts: pa.Array) -> pa.Array:
        data, bounds = text_bytes(texts)
        space_mask = is_space(data)
        word_ends = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
        last_two_bytes = (
            data[np.maximum(word_ends - 2, 0)].astype(np.uint16) << 8
            | data[word_ends - 1]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_ends] = ~np.isin(last_two_bytes, _UNICODE_SPACE_SUFFIXES)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        return concat_binary_runs(
            cached_encode(split_bytes(data, word_bounds)),
            np.searchsorted(word_bounds, bounds),
        )

    return encode_texts
