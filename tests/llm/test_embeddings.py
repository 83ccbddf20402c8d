from __future__ import annotations

from collections import Counter

import numpy as np

from tests.llm.corpus import reference_components, table
from tillhouse.llm.binary_codes import Quantiser, normalize_rows
from tillhouse.llm.embeddings import CosineSearchConfig, near_duplicate_vectors

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def random_vectors_at_cosine(
    unit_vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return one random unit vector per input row, with the given cosine similarity to that row."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (
        unit_vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]
    )


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    return (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def search(spark, vectors: np.ndarray, **options) -> list:
    df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    return (
        near_duplicate_vectors(df, CosineSearchConfig(**options))
        .orderBy("vec_id")
        .collect()
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            unit_vectors,
            3
            * random_vectors_at_cosine(
                unit_vectors, np.resize([0.9001, 0.8999], 2000), rng
            ),
        ]
    )
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    actual = np.array([row.n_links for row in search(spark, vectors)])
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.99


def test_tight_and_loose_clusters_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.normal(size=(150, 16)) + 0.5)
    tight_cluster = random_vectors_at_cosine(
        unit_vectors[[0] * 200], rng.uniform(0.97, 1, 200), rng
    )
    loose_cluster = random_vectors_at_cosine(
        unit_vectors[[1] * 100], rng.uniform(0.85, 0.99, 100), rng
    )
    vectors = np.vstack(
        [
            unit_vectors,
            tight_cluster,
            loose_cluster,
            tight_cluster[:9],
            unit_vectors[:9],
        ]
    )
    adjacency = exact_adjacency_matrix(vectors)
    actual = search(spark, vectors, tile_vectors=32)
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    expected = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert [(row.component_id, row.kept) for row in actual] == [
        (root, root == node) for node, root in expected.items()
    ]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        (20, [1e300, 1e300]),
        (21, [1e-320, 1e-320]),
        (None, [2.0, 2.0]),
        (22, [-1.0, -1.0]),
        (23, [1.0, 1.0, 0.0]),
    ]
    rows += [(24, [5.0]), (24, [5.0]), (25, [0.5]), *enumerate(invalid_vectors)]
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
    ]
    expected += [
        (24, 2, 24, True),
        (24, 2, 24, True),
        (25, 2, 24, False),
        *((n, 0, n, True) for n in range(12)),
    ]
    assert Counter(
        map(tuple, near_duplicate_vectors(table(spark, rows, VECTOR_SCHEMA)).collect())
    ) == Counter(expected)


def test_estimates_are_unbiased_and_upper_bounds_hold_while_pruning_most_pairs():
    rng = np.random.default_rng(3)
    unit_vectors = normalize_rows(rng.normal(size=(1500, 64)) + 0.3)
    neighbors = random_vectors_at_cosine(unit_vectors, np.full(1500, 0.9), rng)
    quantiser = Quantiser.fit(unit_vectors, seed=0)
    codes = quantiser.encode(unit_vectors)
    query_codes = quantiser.encode(neighbors)
    estimates, bounds = (
        quantiser.upper_bounds(codes, query_codes, num_std_errors)
        for num_std_errors in (0, 3)
    )
    assert abs(np.diag(estimates).mean() - 0.9) < 0.005
    assert (np.diag(bounds) >= 0.9).all()
    assert (bounds >= unit_vectors @ neighbors.T).mean() > 0.995
    assert (bounds >= 0.9).mean() < 0.01
