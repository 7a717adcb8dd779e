"""Test the epsilon grid order join against a brute-force cosine similarity matrix."""

import math
from itertools import pairwise

import numpy as np
import pytest

from clearwell.llm.embedding_dedup import Grid, cluster_similar_vectors
from clearwell.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    compute_component_ids,
    count_values,
    add_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


@pytest.mark.parametrize(
    ("dimensions", "cosine", "block_rows"), [(3, 0.998, 40), (24, 0.95, 600)]
)
def test_finds_all_similar_pairs(spark, dimensions, cosine, block_rows):
    rng = np.random.default_rng(dimensions)
    random_vectors = rng.normal(size=(600, dimensions))
    dense_cluster = random_vectors[0] + rng.normal(0, 0.2, (300, dimensions))
    vectors = rng.permutation(
        np.vstack(
            [
                random_vectors,
                dense_cluster,
                random_vectors[:20],
                3 * random_vectors[10:30],
            ]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= cosine
    component_ids = compute_component_ids(
        len(vectors), np.argwhere(np.triu(is_similar, 1)).tolist()
    )
    embeddings_df = create_small_dataframe(
        spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )

    clusters_df = cluster_similar_vectors(embeddings_df, cosine, block_rows=block_rows)

    expected = [
        (i, is_similar[i].sum() - 1, component_id, component_id == i)
        for i, component_id in enumerate(component_ids)
    ]
    assert sorted(map(tuple, clusters_df.collect())) == expected


def test_dense_clusters_are_linked_without_interval_search(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = np.repeat([[1.0] * 8, [-1.0] * 8], [400, 200], axis=0) + rng.normal(
        0, 0.02, (600, 8)
    )
    embeddings_df = create_small_dataframe(
        spark,
        list(enumerate([*vectors.tolist(), vectors[0].tolist()])),
        EMBEDDING_SCHEMA,
    )
    monkeypatch.setattr(Grid, "near_intervals", None)

    clusters_df = cluster_similar_vectors(embeddings_df, block_rows=10)

    assert count_values(clusters_df, "component_id", "n_links") == {
        (0, 400): 401,
        (400, 199): 200,
    }


def test_distant_intervals_are_skipped():
    points = np.linspace(-1, 1, 64 * 256)[:, None]
    full_range = slice(0, 64 * 256)
    pairs = sorted(
        Grid(np.eye(1), 0.9999).near_intervals(points, full_range, full_range)
    )

    leaves = [left for left, right in pairs if left == right]
    assert np.array_equal(np.vstack([points[leaf] for leaf in leaves]), points)
    assert [pair for pair in pairs if pair[0] != pair[1]] == list(pairwise(leaves))
    assert 100 < len(pairs) <= 127


def test_narrower_cells_meet_target_recall(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(4000, 64))
    vectors = np.vstack([originals, originals + rng.normal(0, 0.3, originals.shape)])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = np.array(
        [(unit_vectors @ vector >= 0.95).sum() - 1 for vector in unit_vectors]
    )
    embeddings_df = create_small_dataframe(
        spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )

    clusters_df = cluster_similar_vectors(
        embeddings_df, recall=0.9, grid_dimensions=3, block_rows=100
    )

    link_counts = clusters_df.toPandas().sort_values("vec_id").n_links.to_numpy()
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.9 * expected.sum() > 4000


def test_cosine_threshold_is_inclusive_with_mixed_dimensions(spark):
    padded = (
        [*prefix, *[0.0] * padding]
        for padding in range(12)
        for prefix in ([1.0, 0.0], [3.0, 4.0])
    )
    embeddings_df = create_small_dataframe(
        spark, list(enumerate(padded)), EMBEDDING_SCHEMA
    )
    boundary_df, stricter_df = (
        cluster_similar_vectors(embeddings_df, c, block_rows=3)
        for c in (0.6, math.nextafter(0.6, 1))
    )
    assert count_values(boundary_df, "component_id", "n_links") == {
        (component_id, 1): 2 for component_id in range(0, 24, 2)
    }
    assert count_values(stricter_df, "n_links") == {0: 24}


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1e300, 1e298]),
        (2, [1.0, 0.0, 0.0]),
    ]
    rows += list(enumerate(invalid_vectors, 10))

    clusters_df = cluster_similar_vectors(
        add_conflicting_columns(create_small_dataframe(spark, rows, EMBEDDING_SCHEMA))
    )

    singletons = {(vec_id, 0, vec_id, True): 1 for vec_id in [2, *range(10, 22)]}
    assert (
        count_values(clusters_df, *clusters_df.columns)
        == {(1, 2, 1, True): 2, (None, 2, 1, False): 1} | singletons
    )


def test_handles_empty_input(spark):
    assert (
        cluster_similar_vectors(
            create_small_dataframe(spark, [], EMBEDDING_SCHEMA)
        ).count()
        == 0
    )
