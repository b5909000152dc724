"""Batch text encoding with the `tokenizers` library.

With a plain byte-level tokenizer, each task encodes each distinct word once. Other tokenizers
encode whole texts. In both cases, ids and offsets match the library's output for the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sessionmill.llm.tokens import ID_TYPE, Encoder, pack_ids, make_wordwise_encoder
from sessionmill.llm.words import lengths_to_bounds, slice_by_size, text_bytes
from sessionmill.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class EncodedBatch(NamedTuple):
    """Concatenated tokens of a batch of texts. The tokens of text `i` start at `bounds[i]`.

    `spans` holds each token's start and stop character offsets, relative to the first text.
    """

    ids: np.ndarray
    spans: np.ndarray
    bounds: np.ndarray


OffsetEncoder = Callable[[Sequence[str]], EncodedBatch]


def is_plain_byte_level(tokenizer_json: str) -> bool:
    """Return whether tokens preserve the input bytes exactly and never cross word boundaries."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
    )


def make_text_encoder(tokenizer: Tokenizer) -> Encoder:
    def encode(texts: pa.Array) -> pa.Array:
        strings = pc.fill_null(texts, "").to_pylist()
        ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in strings]
        return pack_ids(
            np.concatenate(ids), lengths_to_bounds(np.array(list(map(len, ids))))
        )

    return encode


def make_word_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder that batches words and splits the resulting ids by token byte length."""
    sizes = _token_byte_lengths(tokenizer)

    def encode_chunk(words: pa.Array) -> list[int]:
        batch = [words.cast(pa.large_string()).to_pylist()]
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return tokenizer.encode_batch_fast(batch, **options)[0].ids

    def encode(words: pa.Array) -> pa.Array:
        ids = np.concatenate(
            [encode_chunk(chunk) for chunk in slice_by_size(words, 2**12)]
        )
        return pack_ids(
            ids, np.searchsorted(lengths_to_bounds(sizes[ids]), text_bytes(words)[1])
        )

    return make_wordwise_encoder(encode)


def text_offset_encoder(tokenizer: Tokenizer) -> OffsetEncoder:
    def encode(texts: Sequence[str]) -> EncodedBatch:
        ids, spans = [], []
        for text, text_start in zip(texts, lengths_to_bounds(list(map(len, texts)))):
            encoded = tokenizer.encode(text, add_special_tokens=False)
            ids.append(np.array(encoded.ids, ID_TYPE))
            spans.append(
                np.array(encoded.offsets, np.int64).reshape(-1, 2) + text_start
            )
        return EncodedBatch(
            np.concatenate(ids),
            np.concatenate(spans),
            lengths_to_bounds(list(map(len, ids))),
        )

    return encode


def word_offset_encoder(tokenizer: Tokenizer) -> OffsetEncoder:
    """Build an encoder that derives offsets from the cumulative sum of token byte lengths.

    This works because byte-level tokens cover the text with no gaps or overlaps.
    """
    sizes = _token_byte_lengths(tokenizer)
    encode_segments = make_word_encoder(tokenizer)
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    special_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    split = re.compile(f"({special_pattern or '(?!)'})").split

    def encode(texts: Sequence[str]) -> EncodedBatch:
        segments = pa.array(list(map(split, texts)), pa.large_list(pa.large_string()))
        packed, bounds = text_bytes(encode_segments(segments.values))
        ids = packed.view(ID_TYPE)
        offsets = lengths_to_bounds(sizes[ids])
        char_counts = np.cumsum((text_bytes(segments.values)[0] & 0xC0) != 0x80)
        spans = np.column_stack(
            [char_counts[offsets[:-1]] - 1, char_counts[offsets[1:] - 1]]
        )
        return EncodedBatch(
            ids, spans, bounds[segments.offsets.to_numpy()] // ID_TYPE.itemsize
        )

    return encode


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token id. The vocabulary stores one character per byte."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes
