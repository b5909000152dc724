from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionmill.llm import packing, queries
from sessionmill.llm.packing_plan import PackingPattern, plan_sequences
from sessionmill.llm.tokens import unpack_ids, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_token_ids(
    texts, tokenizer_file: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_chunks(doc_ids, texts, capacity: int):
    for doc_id, ids in zip(doc_ids, reference_token_ids(texts)):
        ids = np.array([*ids, 0], "<u4")
        stops = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes()


def count_gapless_sequences(placements, capacity: int) -> int:
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_assigns_every_chunk_exactly_once(counts):
    assigned_counts, n_underfilled = Counter(), 0
    for pattern in plan_sequences(counts, 40):
        size = sum(length * count for length, count in pattern.pieces.items())
        assert 0 < size <= 40 and pattern.sequences > 0
        n_underfilled += pattern.sequences * (size <= 20)
        assigned_counts.update(
            {
                length: count * pattern.sequences
                for length, count in pattern.pieces.items()
            }
        )
    assert assigned_counts == counts and n_underfilled <= 1


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    # Best fit alone would pair 5 with 4 and need a third sequence.
    assert plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10) == [
        PackingPattern({5: 1, 3: 1, 2: 1}, 1),
        PackingPattern({4: 1, 3: 2}, 1),
    ]


def test_patterns_use_only_available_chunks():
    assert plan_sequences({4: 3, 2: 4}, 10) == [
        PackingPattern({4: 2, 2: 1}, 1),
        PackingPattern({4: 1, 2: 3}, 1),
    ]
    assert plan_sequences({5: 3}, 10) == [
        PackingPattern({5: 2}, 1),
        PackingPattern({5: 1}, 1),
    ]


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_chunk_lengths(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        plan_sequences({length: 1}, 10)


def test_edge_case_rows_are_chunked_packed_and_assembled(spark, many_pieces):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        " a" * 63,
        " a" * 64,
        generate_text(1, 20_000),
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, None, 50]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, doc_ids).coalesce(2)
    )
    packed_df = packing.pack_sequences(
        packing.chunk_documents(
            docs_df, resolve_tokenizer_path(queries.TOKENIZER_FILE), 64
        ),
        64,
    )
    assert len(check_and_drop_conflicting_columns(packed_df)[0]) == 7
    rows = packed_df.orderBy("sequence_id", "offset").collect()
    actual = [(row.doc_id, row.piece, row.start, row.length, row.ids) for row in rows]
    assert_same_rows(actual, reference_chunks(doc_ids, texts, 64))
    count_gapless_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 64
    )

    sequences = packing.assemble_sequences(packed_df).orderBy("sequence_id").collect()
    assert b"".join(row.ids for row in sequences) == b"".join(row.ids for row in rows)
    assert [offset for row in sequences for offset in row.offsets] == [
        row.offset for row in rows
    ]


def test_equal_length_chunks_fill_sequences_across_partitions(spark, many_pieces):
    packed_df = packing.pack_sequences(
        spark.range(3000, numPartitions=11).withColumn("length", F.lit(3)), 9
    )
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    assert count_gapless_sequences(placements, 9) == 1000


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    ids_col = packing.token_ids("text", resolve_tokenizer_path("word_bpe_49k.json"))
    ids_df = (
        make_documents_df(spark, EDGE_CASE_TEXTS)
        .coalesce(1)
        .select(ids_col.alias("ids"))
        .select(unpack_ids("ids"))
    )
    assert [row[0] for row in ids_df.collect()] == reference_token_ids(
        EDGE_CASE_TEXTS, "word_bpe_49k.json"
    )


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, sample_dir):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    chunks = reference_chunks(
        *zip(*read_rows(sample_dir, "documents", "doc_id", "text")), 2048
    )
    assert_same_rows(
        [row[:5] for row in rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    n_sequences = count_gapless_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert n_sequences <= math.ceil(sum(row.length for row in rows) / 2048) + 1
