from __future__ import annotations

import numpy as np
import pytest

from sessionmill.llm import queries
from sessionmill.llm.embeddings import PivotIndex, embedding_groups
from tests.llm.support import (
    read_rows,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_cosine(
    cosine: float, count: int, seed: int, dimensions: int = 64
) -> np.ndarray:
    base, other = np.random.default_rng(seed).normal(size=(2, count, dimensions))
    base = normalize_vectors(base)
    orthogonal = normalize_vectors(
        other - (other * base).sum(axis=1, keepdims=True) * base
    )
    return np.vstack([base, cosine * base + (1 - cosine**2) ** 0.5 * orthogonal])


def reference_groups(rows) -> list[tuple]:
    ids, vectors, labels = zip(*rows)
    vectors = normalize_vectors(np.array(vectors, float))
    adjacency = (vectors @ vectors.T >= 0.93) & np.equal.outer(labels, labels)
    component_ids = reference_connected_components(ids, zip(*np.nonzero(adjacency)))
    return [
        (vec_id, n - 1, component_id, vec_id == component_id)
        for vec_id, n, component_id in zip(
            ids, adjacency.sum(1).tolist(), component_ids
        )
    ]


@pytest.mark.parametrize("dimensions", [2, 3, 8, 16, 32, 64, 384])
def test_similar_pairs_become_candidates_across_dimensions(dimensions):
    index = PivotIndex.for_size(10**10)
    nearest = index.nearest(
        make_pairs_with_cosine(0.93, 500, 0, dimensions), index.pivots(dimensions)
    )
    is_candidate = [
        len({*a} & {*b}) >= index.shared
        and bool({*a[: index.posted]} & {*b[: index.posted]})
        for a, b in zip(nearest[:500], nearest[500:])
    ]
    assert np.mean(is_candidate) > 0.95


@pytest.mark.parametrize("n_vectors", [0, 10**10])
def test_high_recall_above_threshold_and_no_links_below(spark, n_vectors):
    vectors = np.vstack(
        [
            make_pairs_with_cosine(0.9301, 200, seed=1),
            make_pairs_with_cosine(0.9299, 100, seed=2),
        ]
    )
    embeddings_df = table(
        spark,
        [(i, list(vector), 0) for i, vector in enumerate(vectors)],
        EMBEDDING_SCHEMA,
    )
    groups_df = embedding_groups(
        embeddings_df, index=PivotIndex.for_size(n_vectors)
    ).orderBy("vec_id")
    link_counts = [row.n_links for row in groups_df.collect()]
    assert (
        max(link_counts) == 1
        and sum(link_counts[:400]) >= 0.95 * 400
        and not any(link_counts[400:])
    )


def test_large_cluster_links_are_counted_once_across_posting_lists_and_tiles(
    spark, many_pieces
):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=64) + 0.08 * rng.normal(size=(150, 64))
    vectors = np.vstack([cluster, cluster[:40], rng.normal(size=(100, 64))])
    rows = [(999 - i, list(vector), i % 7 // 5) for i, vector in enumerate(vectors)]
    groups_df = embedding_groups(
        table(spark, rows, EMBEDDING_SCHEMA), index=PivotIndex(256, tile_size=32)
    )
    assert_same_rows(collect_rows(groups_df), reference_groups(rows))


def test_embedding_groups_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    isolated_rows = [
        (100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    isolated_rows += [
        (50, [1.0, 0.0], None),
        (51, [1.0, 0.0], None),
        (52, [1.0, 0.0], 2),
        (53, [1.0, 0.0, 0.0], 1),
    ]
    connected_rows = [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (2, [1e300, 2e299], 1),
        (None, [1e-300, 4.2e-301], 1),
    ]
    groups_df = embedding_groups(
        with_conflicting_columns(
            table(spark, isolated_rows + connected_rows, EMBEDDING_SCHEMA)
        )
    )
    expected = [
        (3, 2, 2, False),
        (3, 2, 2, False),
        (2, 3, 2, True),
        (None, 1, 2, False),
    ]
    assert_same_rows(
        collect_rows(groups_df),
        expected + [(row[0], 0, row[0], True) for row in isolated_rows],
    )


def test_sample_embedding_groups_match_brute_force(spark, sample_dir):
    expected = reference_groups(
        read_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert_same_rows(
        collect_rows(queries.embedding_components(spark, sample_dir)), expected
    )
