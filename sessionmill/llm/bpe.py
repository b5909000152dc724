"""Byte-level BPE implemented in SQL and run by an embedded DuckDB in each partition.

A word is one match of the split pattern, and starts as one row per byte. A recursive query joins
these rows to the merge table and merges each word's leftmost lowest-rank pair until no mergeable
pairs remain. Decoding is an ordered aggregation over the vocabulary. No shuffle is needed, and each
task encodes a distinct word only once.

Null and empty texts encode to no ids, and null ids decode to no bytes. Texts are never truncated,
and duplicates encode identically. Special tokens are not supported: their strings are treated as
ordinary text. Out-of-vocabulary ids raise an error. The API consists of column functions, so column
names cannot collide. Letter and digit classes come from the `regex` package, whose Unicode version
may be newer than that of other tools.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from sessionmill.llm.columns import apply_text_udf
from sessionmill.llm.tokens import (
    ID_TYPE,
    CachingEncoder,
    pack_ids,
    concat_binary_runs,
    make_wordwise_encoder,
)
from sessionmill.llm.words import lengths_to_bounds, slice_by_size, text_bytes
from sessionmill.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The split pattern that GPT-2 style byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row holds a token, its start and end byte offsets, and the next token. A pair's rank is the
# id of the merged token. `best` puts the rank in the high bits, leaving the low bits for the offset,
# so the minimum selects the leftmost lowest-rank pair.
MERGE_LEFTMOST_PAIRS_SQL = """
WITH RECURSIVE state AS (
    SELECT word, start, start + 1 AS stop, token, following, false AS done FROM bytes
    UNION ALL
    SELECT
        word,
        CASE WHEN start = middle THEN pair_start ELSE start END,
        stop,
        CASE WHEN start = middle THEN made ELSE token END,
        CASE WHEN stop = pair_start THEN made ELSE following END,
        made IS NULL
    FROM state
    LEFT JOIN (
        SELECT
            word,
            (min(best + start) >> 32)::INTEGER AS made,
            (min(best + start) & 2147483647)::INTEGER AS pair_start,
            (min(best + stop) & 2147483647)::INTEGER AS middle
        FROM state JOIN (SELECT *, rank::BIGINT << 32 AS best FROM merges) USING (token, following)
        GROUP BY word
    ) USING (word)
    WHERE NOT done AND start IS DISTINCT FROM pair_start
)
SELECT start, token FROM state WHERE done
"""

# Merging one pair per iteration is quadratic in word length. A trained merge never creates a
# lower-rank pair, so the next merges are known in advance: the remaining pairs of the same rank, or
# every other one where they overlap. For long words, apply all of them in a single iteration.
MERGE_PAIRS_BY_RANK_SQL = """
WITH RECURSIVE state AS (
    SELECT word, start, token, following, false AS done FROM bytes
    UNION ALL (
        WITH ranked AS (
            SELECT word, start, token, rank,
                min(rank) OVER (PARTITION BY word) AS lowest,
                row_number() OVER (PARTITION BY word ORDER BY start) AS place
            FROM state LEFT JOIN merges USING (token, following)
            WHERE NOT done
        ), chosen AS (
            SELECT *, coalesce(rank = lowest, false) AND (
                place - max(CASE WHEN rank = lowest THEN 0 ELSE place END)
                    OVER (PARTITION BY word ORDER BY start)
            ) % 2 = 1 AS contracts
            FROM ranked
        ), contracted AS (
            SELECT word, start, CASE WHEN contracts THEN rank ELSE token END AS token, lowest
            FROM chosen
            QUALIFY NOT lag(contracts, 1, false) OVER (PARTITION BY word ORDER BY start)
        )
        SELECT word, start, token, lead(token, 1, -1) OVER (PARTITION BY word ORDER BY start),
            lowest IS NULL
        FROM contracted
    )
)
SELECT start, token FROM state WHERE done
"""
_LONG_WORD_BYTES = 96

# DuckDB's string_agg only supports text, so the vocabulary stores token bytes hex-encoded.
DECODE_SQL = """
SELECT owner, count(*) AS known, unhex(string_agg(digits, '' ORDER BY place)) AS bytes
FROM tokens JOIN vocabulary USING (token)
GROUP BY owner
"""


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a trained vocabulary: all tokens and all pairs that merge into a token.

    `byte_tokens` maps each byte to its token id, and `neighbours` flags the byte pairs that are
    adjacent in at least one token.
    """

    tokens: pa.Table
    merges: pa.Table
    byte_tokens: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.of_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def of_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        ids = np.array(list(ranks.values()), ID_TYPE)
        adjacency = np.zeros((256, 256), bool)
        for pair in {pair for token in ranks for pair in pairwise(token)}:
            adjacency[pair] = True
        return cls(
            pa.table({"token": ids, "digits": [token.hex() for token in ranks]}),
            pa.table(list(columns), ["token", "following", "rank"]),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            adjacency,
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids, packed as little-endian unsigned 32-bit integers."""
    return apply_text_udf(text, lambda: Codec(vocabulary).encode, "binary")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids to bytes, which are valid UTF-8 if the ids encode a complete text."""
    return apply_text_udf(ids, lambda: Codec(vocabulary).decode, "binary")


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode text in one Python worker, returning a struct of `ids` and `decoded`."""
    return apply_text_udf(
        text, lambda: Codec(vocabulary).round_trip, "ids binary, decoded binary"
    )


class Codec:
    """Per-task BPE codec backed by a single-threaded, in-memory DuckDB that never spills to disk."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary.tokens).create("vocabulary")
        self._database.from_arrow(vocabulary.merges).create("merges")
        self._vocabulary = vocabulary
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._encode_words = CachingEncoder(self._merge_words)
        self._encode_texts = make_wordwise_encoder(self._split_and_merge)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._encode_texts(texts).cast(pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        data, bounds = text_bytes(ids)
        if (bounds % ID_TYPE.itemsize).any():
            raise ValueError("ids must be whole 32-bit integers")
        tokens = data.view(ID_TYPE)
        bounds = bounds // ID_TYPE.itemsize
        row_indices = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(bounds))
        positions = np.arange(len(tokens), dtype=np.int32)
        result = self._query(
            DECODE_SQL, "tokens", owner=row_indices, place=positions, token=tokens
        )
        if result["known"].to_numpy().sum() != len(tokens):
            raise ValueError("some ids are not in the vocabulary")
        result = result.sort_by("owner")
        decoded = result["bytes"].cast(pa.large_binary()).combine_chunks()
        row_bounds = np.searchsorted(
            result["owner"].to_numpy(), np.arange(len(ids) + 1)
        )
        return concat_binary_runs(decoded, row_bounds).cast(pa.binary())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _split_and_merge(self, chunks: pa.Array) -> pa.Array:
        matches = map(self._split, chunks.cast(pa.large_string()).to_pylist())
        words = pa.array(list(matches), pa.large_list(pa.large_string()))
        ids = self._encode_words(words.values.cast(pa.large_binary()))
        return concat_binary_runs(ids, words.offsets.to_numpy())

    def _merge_words(self, words: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._merge(batch) for batch in slice_by_size(words, 2**19)]
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        data, bounds = text_bytes(words)
        # No merge can span two bytes that are never adjacent in a token, so split words there too.
        is_word_end = ~self._vocabulary.neighbours[data, np.roll(data, -1)]
        is_word_end[bounds[1:] - 1] = True
        word_ids = lengths_to_bounds(is_word_end)[:-1].astype(np.int32)
        tokens = self._vocabulary.byte_tokens[data]
        next_tokens = np.where(is_word_end, -1, np.roll(tokens, -1))
        is_long_word = (np.bincount(word_ids) > _LONG_WORD_BYTES)[word_ids]
        token_at_offset = np.full(len(data), -1, np.int32)
        for query, mask in (
            (MERGE_LEFTMOST_PAIRS_SQL, ~is_long_word),
            (MERGE_PAIRS_BY_RANK_SQL, is_long_word),
        ):
            if mask.any():
                offsets = np.flatnonzero(mask).astype(np.int32)
                pairs = {"token": tokens[offsets], "following": next_tokens[offsets]}
                result = self._query(
                    query, "bytes", word=word_ids[offsets], start=offsets, **pairs
                )
                token_at_offset[result["start"].to_numpy()] = result["token"].to_numpy()
        return pack_ids(
            token_at_offset[token_at_offset >= 0],
            lengths_to_bounds(token_at_offset >= 0)[bounds],
        )

    def _query(self, query: str, table: str, **columns: np.ndarray) -> pa.Table:
        return (
            self._database.register(table, pa.table(columns))
            .sql(query)
            .to_arrow_table()
        )
