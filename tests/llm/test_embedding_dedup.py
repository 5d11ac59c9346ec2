"""Tests for embedding deduplication against a brute-force pairwise reference."""

import numpy as np
import pytest

from smeltery.llm.corpus import CORPUS_SCHEMAS
from smeltery.llm.embedding_dedup import find_similar_vectors
from smeltery.llm.lattice import ROOTS, LatticeHash, nearest_e8
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import to_multiset, make_df


def embeddings(spark, rows):
    return make_df(spark, CORPUS_SCHEMAS["embeddings"], rows)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(unit_vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = unit(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels == labels[:, None])
    np.fill_diagonal(adjacency, False)
    components = find_connected_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    return [
        (n, degree, components[n], components[n] == n)
        for n, degree in zip(components, adjacency.sum(axis=1))
    ]


def test_nearest_e8_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8(points)
    assert (
        len(np.unique(ROOTS, axis=0)) == 240
        and (np.square(ROOTS).sum(axis=1) == 2).all()
    )
    assert (nearest % 1 == nearest[:, :1] % 1).all() and (
        nearest.sum(axis=1) % 2 == 0
    ).all()
    # A point lies in a Voronoi cell if it satisfies all 240 of the cell's half-space constraints.
    assert ((points - nearest) @ ROOTS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("vectors", [10, 5_000, 1_000_000])
def test_recall_at_threshold_holds_across_dataset_sizes(vectors):
    rng = np.random.default_rng(1)
    hasher = LatticeHash.tuned(0.93, 0.005, vectors, 4)
    unit_vectors = unit(rng.standard_normal((400, 48)))

    def collision_rate(cosine: float) -> float:
        left = hasher.cells(unit_vectors)
        right = hasher.cells(rotate_vectors(unit_vectors, cosine, rng))
        return (
            ((left == right[..., :1]) | (right == left[..., :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(0.93) >= 0.975
    assert collision_rate(0.0) <= 20 / vectors


def test_link_counts_are_exact_for_dense_clusters_and_chains_across_tiles(
    spark, as_if_huge
):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.standard_normal((300, 64)))
    cluster = rotate_vectors(np.repeat(base_vectors[:1], 150, axis=0), 0.992, rng)
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.955, rng))
    vectors = np.vstack(
        [base_vectors, cluster, *chain, *[cluster[:1]] * 200, 3 * base_vectors[2:9]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(n, vector, int(n % 10 == 0)) for n, vector in zip(ids, vectors.tolist())]
    result_df = find_similar_vectors(
        embeddings(spark, rows), miss_probability=1e-4, stripe_vectors=16
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(rows))


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(3)
    unit_vectors = unit(rng.standard_normal((600, 64)))
    rotated = [
        rotate_vectors(unit_vectors[:300], 0.930001, rng),
        rotate_vectors(unit_vectors[300:], 0.929999, rng),
    ]
    rows = [
        (n, vector, 1)
        for n, vector in enumerate(np.vstack([unit_vectors, *rotated]).tolist())
    ]
    link_counts = dict(
        find_similar_vectors(embeddings(spark, rows))["vec_id", "n_links"].collect()
    )
    assert sum(link_counts[n] for n in range(300)) >= 0.97 * 300
    assert not any(link_counts[n] for n in range(300, 600))


def test_invalid_or_unlabelled_vectors_have_no_links(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [(23, [1.0, 2.0], 2), (None, [1.0, 2.0], 1)]
    linked_rows = [
        (30, [1e300, 2e300], 1),
        (31, [1e-320, 2e-320], 1),
        *[(32, [1.0, 2.0], 1)] * 2,
    ]
    result_df = find_similar_vectors(
        with_conflicting_columns(embeddings(spark, rows + linked_rows))
    )
    assert to_multiset(result_df) == to_multiset(
        [
            *((n, 0, n, True) for n, *_ in rows),
            *((n, 3, 30, n == 30) for n, *_ in linked_rows),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(embeddings(spark, [])).isEmpty()
