from __future__ import annotations

import base64
import hashlib
import random
import string

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionmill.llm import bpe, queries
from sessionmill.llm.tokens import CachingEncoder, unpack_ids, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def reference_encoder(name: str):
    lines = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding(name, **options).encode_ordinary


@pytest.fixture(
    scope="module", params=[queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def assert_like_library(request):
    codec = bpe.Codec(bpe.Vocabulary.read(resolve_tokenizer_path(request.param)))
    reference_encode = reference_encoder(request.param)

    def assert_matches_tiktoken(texts: list[str]) -> None:
        for text, result in zip(
            texts, codec.round_trip(pa.array(texts)).to_pylist(), strict=True
        ):
            assert np.frombuffer(result["ids"], "<u4").tolist() == reference_encode(
                text
            )
            assert result["decoded"] == text.encode()

    return assert_matches_tiktoken


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(" \n\t\r\x1c\x85\xa0 　'stel12.é©à漢🙂"), min_size=1))
def test_encoding_matches_tiktoken_on_arbitrary_text(assert_like_library, texts):
    assert_like_library(texts)


def test_encoding_matches_tiktoken_on_very_long_words(assert_like_library):
    rng = random.Random(1)
    random_words = [
        "".join(rng.choices(alphabet, k=400))
        for alphabet in ("ab", "thenrs", "=-", "01")
    ]
    random_words.append("".join(rng.choices(string.ascii_lowercase, k=100_000)))
    assert_like_library(
        ["a" * 100_001, "ab" * 5000, " " * 999 + "x", "漢字" * 300, *random_words]
    )


def test_edge_case_rows_round_trip_in_spark(spark):
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(queries.RANKS_FILE))
    reference_encode = reference_encoder(queries.RANKS_FILE)
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", generate_text(1, 500) * 400]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)).coalesce(2)
    )
    encoded = docs.withColumn("ids", bpe.encode("text", vocabulary))
    result = encoded.withColumns(
        {"text": bpe.decode("ids", vocabulary), "ids": unpack_ids("ids")}
    )
    expected = [
        (None, (text or "").encode(), reference_encode(text or "")) for text in texts
    ]
    assert check_and_drop_conflicting_columns(result) == expected


def test_rank_ties_merge_leftmost_first_and_unknown_ids_raise():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256}
    codec = bpe.Codec(bpe.Vocabulary.of_ranks(ranks))
    assert np.frombuffer(
        codec.encode(pa.array(["aaa"]))[0].as_py(), "<u4"
    ).tolist() == [256, 97]
    assert codec.decode(pa.array([None], pa.binary())).to_pylist() == [b""]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([(257).to_bytes(4, "little")]))


def test_full_cache_is_cleared_without_changing_results():
    cache_misses = []

    def identity_encoder(values):
        cache_misses.extend(values.to_pylist())
        return values

    encode = CachingEncoder(identity_encoder, max_bytes=100)
    for values in ([b"a", b"b", b"a"], [b"b", b"c" * 100], [b"a"]):
        assert encode(pa.array(values, pa.large_binary())).to_pylist() == values
    assert cache_misses == [b"a", b"b", b"c" * 100, b"a"]


def test_encoding_matches_tiktoken_on_sample_corpus(spark, sample_dir):
    reference_encode = reference_encoder(queries.RANKS_FILE)
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        ids = np.array(reference_encode(text), "<u4")
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, text.encode())]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(collect_rows(queries.bpe_round_trip(spark, sample_dir)), expected)
