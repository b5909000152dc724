from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from sessionmill.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_rows,
    reference_connected_components,
    table,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def fingerprint_by_hand(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
            for i in shingle_starts
        ],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(doc_ids, texts) -> list[tuple]:
    fingerprints = list(map(fingerprint_by_hand, texts))
    return list(
        zip(
            doc_ids,
            fingerprints,
            reference_connected_components(doc_ids, find_close_pairs(fingerprints, 4)),
        )
    )


def random_walk_fingerprints(count: int, bits: range) -> list[int]:
    """Return sorted, distinct fingerprints from a random walk flipping 1-7 of `bits` per step."""
    rng, fingerprints = random.Random(count), [-12345]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 7)))
        fingerprints.append(((fingerprints[-1] ^ flip_mask) + 2**63) % 2**64 - 2**63)
    return sorted(set(fingerprints))


@pytest.mark.parametrize(
    ("prints", "distance", "bucket_size"),
    [
        *[
            (random_walk_fingerprints(200, range(64)), distance, 2**14)
            for distance in (0, 1, 3, 4, 5)
        ],
        (random_walk_fingerprints(1500, range(8, 64)), 4, 2**14),
        (random_walk_fingerprints(60, range(8, 24)), 4, 12),
    ],
    ids=["0", "1", "3", "4", "5", "bucket sorted in halves", "shuffled on more bits"],
)
def test_links_yield_same_components_as_brute_force(
    spark, prints, distance, bucket_size
):
    fingerprints_df = table(spark, zip(prints), "print bigint")
    fingerprint_pairs = simhash.link_similar_fingerprints(
        fingerprints_df, distance, bucket_size
    ).collect()
    edges = [(prints.index(a), prints.index(b)) for a, b in fingerprint_pairs]
    assert reference_connected_components(
        prints, edges
    ) == reference_connected_components(prints, find_close_pairs(prints, distance))


def test_simhash_groups_handles_edge_case_rows(spark, many_pieces):
    long_text = generate_text(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A  B\nC D E",
        "ünïcode",
        long_text,
        long_text + " more",
        "x",
        "x",
        "y",
        "z",
    ]
    doc_ids = [*range(10, 10 + len(EDGE_CASE_TEXTS)), 3, None, 4, 6, 5, 7, 7, 7, None]
    groups = collect_rows(
        simhash.simhash_groups(
            with_conflicting_columns(make_documents_df(spark, texts, doc_ids))
        )
    )
    unsigned_groups = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_same_rows(unsigned_groups, reference_groups(doc_ids, texts))


def test_drop_near_duplicates_keeps_one_row_per_group(spark, many_pieces):
    base_text = generate_text(1, 5000)
    duplicate_text = generate_text(2, 60)
    rows = [
        (2, base_text),
        (1, base_text + " more"),
        (1, "other"),
        (None, "alone"),
        (None, "alone"),
    ]
    rows += [
        (5, duplicate_text),
        (5, duplicate_text),
        (None, duplicate_text),
        (9, None),
        (8, " "),
    ]
    rows += [(doc_id, duplicate_text) for doc_id in range(100, 400)]
    docs_df = with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (1, base_text + " more"),
        (1, "other"),
        (None, "alone"),
        (5, duplicate_text),
        (8, " "),
    ]
    assert_same_rows(check_and_drop_conflicting_columns(deduplicated_df), expected)


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    groups = reference_groups(
        *zip(*read_rows(sample_dir, "documents", "doc_id", "text"))
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_same_rows(
        collect_rows(queries.simhash_components(spark, sample_dir)), expected
    )
