from __future__ import annotations

import random
from unittest.mock import patch

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from sessionmill.llm import suffix_trees
from sessionmill.llm.substrings import find_repeats, remove_repeats
from sessionmill.llm.words import Words, dense_codes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_repeated_positions,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def assert_matches_brute_force(spark, texts, min_words: int, **options) -> None:
    result_df = remove_repeats(
        make_documents_df(spark, texts), min_words, report="counts", **options
    )
    rows = sorted(result_df.collect())
    positions_by_doc = find_repeated_positions(list(map(words_of, texts)), min_words)
    assert any(positions_by_doc)
    for row, text, repeated_positions in zip(
        rows, texts, positions_by_doc, strict=True
    ):
        words = words_of(text)
        assert tuple(row.counts) == (len(words), len(repeated_positions))
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in repeated_positions
        ]
        assert repeated_positions or row.text == text


@pytest.mark.parametrize(("letters", "min_words"), [("ab", 12), ("abcdé", 5)])
def test_removes_repeats_with_small_vocabulary_and_group_size(
    spark, many_pieces, letters, min_words
):
    rng = random.Random(min_words)
    texts = [
        "".join(
            rng.choice(letters) + rng.choice([" ", "\n", " \t"])
            for _ in range(rng.randrange(60))
        )
        for _ in range(80)
    ]
    assert_matches_brute_force(
        spark, [*texts, "a " * 300, *EDGE_CASE_TEXTS], min_words, group_size=16
    )


def test_removes_frequent_passage_from_short_and_long_documents(spark):
    shared_passage = generate_text(0, 35)
    short_passage = generate_text(1, 34)
    texts = [
        f"{generate_text(seed, 40)} {shared_passage} {generate_text(-seed * 999, seed % 3)}"
        for seed in range(2, 300)
    ]
    texts += [
        f"{generate_text(500, 150_000)} {shared_passage} x {short_passage}",
        short_passage,
        f"y {short_passage} z",
        "la " * 35,
        "lo " * 36,
    ]
    assert_matches_brute_force(spark, texts, 35, group_size=256)


def test_spans_are_maximal_repeats(spark):
    repeats = find_repeats(
        make_documents_df(spark, ["x a b c d e y c d e", "a b c d z"]), 3
    ).collect()
    spans = sorted(list(map(tuple, row.repeats)) for row in repeats)
    assert spans == [[(0, 4)], [(1, 6), (7, 10)]]


def test_remove_repeats_preserves_whitespace_other_columns_and_duplicate_rows(spark):
    texts = [
        " a b c\nkeep\n\nthis ",
        "one\ttwo a b c\nthree a  b c\n",
        "p q r",
        "p q r",
        None,
        None,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, [1, None, 2, 2, 3, 3])
    )
    result_df = remove_repeats(docs_df, 3)
    assert result_df.columns == docs_df.columns
    expected = [
        (1, "keep\n\nthis "),
        (None, "one\ttwo\nthree\n"),
        (2, ""),
        (2, ""),
        (3, None),
        (3, None),
    ]
    assert_same_rows(check_and_drop_conflicting_columns(result_df), expected)


@pytest.mark.parametrize("length", [1, 2, 3, 6, 18])
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(length):
    rng = random.Random(length)
    similar_words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(70)
        for char in "aé\0"
        for suffix_len in (0, 9)
    ]
    sequence = [*similar_words, *rng.choices("ab", k=5000), *similar_words]
    pairs = set()
    for words, separator in (
        (sequence, " "),
        (sequence[7:], "\t\n"),
        (sequence[: length - 1], " "),
    ):
        hashes = (
            Words(pa.array([None, separator.join(words)]))
            .rolling_hashes(length)
            .tolist()
        )
        ngrams = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        pairs.update(zip(ngrams, hashes, strict=True))
    ngrams, hashes = map(set, zip(*pairs))
    assert len(ngrams) == len(hashes) == len(pairs)


def test_suffix_trees_avoid_per_suffix_hash_calls_and_per_word_passes():
    shared_words = [f"w{i}" for i in range(200)]
    near_duplicates = [
        [*shared_words[:i], "x", *shared_words[i + 1 : 35]] for i in range(35)
    ]
    texts = [
        " ".join(words).encode()
        for words in (shared_words, shared_words[50:], *near_duplicates)
    ]
    batch = pa.record_batch(
        {"passage": texts, "passage_id": range(37), "copies": [1] * 37}
    )
    with (
        patch(
            "sessionmill.llm.words.xxh64_intdigest", wraps=xxh64_intdigest
        ) as hash_spy,
        patch.object(suffix_trees, "dense_codes", wraps=dense_codes) as dense_codes_spy,
    ):
        partitioned_suffixes = suffix_trees._partition_suffixes(batch, 35, [], range(1))
        leaves = suffix_trees._build_subtrees(
            pa.table(partitioned_suffixes), 35
        ).to_pylist()
    repeat_starts = {leaf["passage_id"]: sorted(leaf["starts"]) for leaf in leaves}
    assert repeat_starts == {0: list(range(50, 166)), 1: list(range(116))}
    assert hash_spy.call_count == 0
    assert dense_codes_spy.call_count <= 12
