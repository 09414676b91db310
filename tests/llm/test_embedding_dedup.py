import math

import numpy as np
import pytest

from siftline.llm import embedding_dedup, queries
from siftline.llm.binary_codes import Quantizer, candidate_pair_mask
from siftline.llm.embedding_dedup import SimilarityConfig, near_duplicate_vectors
from tests.helpers import assert_same_rows, read_stored_rows
from tests.llm.corpus import reference_connected_components

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosines(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosines: np.ndarray | float
) -> np.ndarray:
    """Generate random vectors with exactly the given cosine similarities to ``unit_vectors``."""
    noise = rng.standard_normal(unit_vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def reference_duplicate_groups(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    groups = reference_connected_components(ids, lambda i, j: adjacency[i, j])
    return [
        (vec_id, int(row.sum()) - 1, group, vec_id == group)
        for vec_id, row, group in zip(ids, adjacency, groups)
    ]


def reconstruct_vectors(
    quantizer: Quantizer, left: np.ndarray, right: np.ndarray
) -> list:
    return [
        quantizer.decode(*quantizer.encode(vectors), side)
        for side, vectors in enumerate((left, right))
    ]


def test_cosine_estimates_are_unbiased_over_rotations():
    rng = np.random.default_rng(0)
    cosines = np.array([-0.5, 0.0, 0.6, 0.95, 1.0])
    left = l2_normalize(rng.standard_normal((5, 32)))
    right = make_vectors_at_cosines(rng, left, cosines)
    samples = (
        reconstruct_vectors(Quantizer(32, seed), left, right) for seed in range(500)
    )
    assert np.mean(
        [(a.vectors * b.vectors).sum(axis=1) for a, b in samples], axis=0
    ) == pytest.approx(cosines, abs=0.015)


@pytest.mark.parametrize("dims", [3, 64, 300])
def test_candidate_mask_keeps_pairs_at_threshold_and_prunes_unrelated_pairs(dims):
    rng = np.random.default_rng(1)
    left = l2_normalize(rng.standard_normal((1500, dims)))
    candidate_mask = candidate_pair_mask(
        *reconstruct_vectors(
            Quantizer(dims, 0), left, make_vectors_at_cosines(rng, left, 0.95)
        ),
        0.95,
        5,
    )
    assert candidate_mask.diagonal().all() and candidate_mask.mean() < (
        0.15 if dims == 3 else 0.001
    )


def test_lsh_false_negative_rate_stays_bounded_as_input_grows():
    for n_vectors in (0, 10**4, 10**10):
        n_tables, n_bits = SimilarityConfig().table_shape(n_vectors)
        assert n_vectors / 2**n_bits <= embedding_dedup.CELL_ROWS
        assert (1 - (1 - math.acos(0.95) / math.pi) ** n_bits) ** n_tables <= 1e-4


@pytest.mark.parametrize(("cell_rows", "tile_rows"), [(512, 1024), (2, 24)])
def test_full_recall_near_threshold_and_in_dense_cluster(
    table, monkeypatch, cell_rows, tile_rows
):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((300, 64)))
    neighbors = make_vectors_at_cosines(
        rng, base_vectors, rng.choice([0.9, 0.9499999, 0.9500001, 0.96], 300)
    )
    two_hop_neighbors = make_vectors_at_cosines(rng, neighbors[:50], 0.955)
    dense_cluster = make_vectors_at_cosines(
        rng, base_vectors[[0] * 150], rng.uniform(0.97, 1, 150)
    )
    vectors = np.vstack(
        [
            base_vectors,
            7 * neighbors,
            two_hop_neighbors,
            dense_cluster,
            base_vectors[[0] * 100],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    assert_same_rows(
        near_duplicate_vectors(table(EMBEDDING_SCHEMA, zip(ids, vectors.tolist()))),
        reference_duplicate_groups(ids, vectors),
    )


def test_query_matches_brute_force(spark, sample_tables):
    rows = read_stored_rows(sample_tables, "embeddings")
    expected = reference_duplicate_groups(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert_same_rows(queries.embedding_near_dedup(spark, sample_tables), expected)


def test_handles_edge_case_vectors(table, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    parallel_rows = [
        (20, [1, 2]),
        (20, [1, 2]),
        (21, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *parallel_rows,
        (22, [1, 2, 0]),
        (23, [-1, -2]),
    ]
    embeddings_df = table(
        f"{EMBEDDING_SCHEMA}, node string, n_links string",
        [(*row, "x", "y") for row in rows],
    )
    expected_duplicates = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22, 23)
    ]
    assert_same_rows(
        near_duplicate_vectors(embeddings_df), expected_duplicates + expected_singletons
    )


def test_handles_empty_input(table):
    assert near_duplicate_vectors(table(EMBEDDING_SCHEMA, [])).isEmpty()
