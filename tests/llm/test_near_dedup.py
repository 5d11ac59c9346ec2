"""Tests for near-duplicate text detection against a brute-force pairwise reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from smeltery.llm.arrays import lengths_to_offsets
from smeltery.llm.minhash import (
    PairVerifier,
    SimilarityConfig,
    compute_band_keys,
    compute_similarity_posteriors,
    compute_signatures,
)
from smeltery.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    find_connected_components,
    documents,
    generate_text,
    generate_words,
    tokenize_words,
    with_conflicting_columns,
)
from tests.support import to_multiset


def brute_force_dedup(rows, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = tokenize_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            hash(tuple(words[start : start + shingle_size])) for start in starts
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if left and 4 * max(len(left), len(right)) <= 5 * min(len(left), len(right))
        if 100 * len(left & right) >= 80 * len(left | right)
    ]
    components = find_connected_components(shingles, edges)
    return [(n, len(shingles[n]), components[n], components[n] == n) for n in shingles]


def make_overlapping_set_pairs(
    n_pairs: int, n_shared: int, n_unique: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    values = rng.integers(
        2**64, size=(n_pairs, n_shared + 2 * n_unique), dtype=np.uint64
    )
    sets = np.stack([values[:, : n_shared + n_unique], values[:, n_unique:]], axis=1)
    return sets.ravel(), lengths_to_offsets([n_shared + n_unique] * 2 * n_pairs)


def test_splitting_large_sparse_cluster_preserves_connectivity(spark, as_if_huge):
    rng = Random(3)
    base_words = generate_words(120, 1)
    texts = [
        " ".join(
            f"x{rng.randrange(9)}" if rng.random() < mutation_rate else word
            for word in base_words
        )
        for mutation_rate in np.linspace(0.01, 0.09, 150)
    ]
    chain_words = generate_words(400, 2)
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)
    ] + texts[:1] * 90
    rows = list(zip(rng.sample(range(-50, 999), len(texts)), texts))
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(2), stripe_texts=4
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(rows, 2))


def test_handles_edge_case_texts_and_pairs_at_threshold(spark):
    long_text = generate_text(700_000, 5)
    texts = [None, None, "", " \t\n", "One", "oNE\x0b", "É", "é", "a\xa0b", "a b"]
    texts += [long_text, f"{long_text} more"]
    texts += ["a b c d e", "a b c d e f", "p q r s", "p q r s t", "z z z", "z z", "z"]
    rows = list(enumerate(texts))
    docs = with_conflicting_columns(documents(spark, [*rows, rows[5], (None, "One")]))
    expected = brute_force_dedup(rows, 2)
    assert [row[0] for row in expected if not row[3]] == [5, 11, 13, 17]
    result_df = find_near_duplicates(docs, SimilarityConfig(2))
    assert to_multiset(result_df) == to_multiset(
        [*expected, expected[5], (None, 1, None, True)]
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(200, 1)
    expected_rows = [(1, text), (5, "alone"), (6, None), (None, text)]
    docs = documents(
        spark, [*expected_rows, (1, text), (2, text.upper()), (3, f"{text} more")]
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert to_multiset(deduplicated_df) == to_multiset(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    for matches in (0, 20, 26, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        tail = density[grid >= 0.8].sum() / density.sum()
        assert compute_similarity_posteriors(32, 0.8)[matches] == pytest.approx(
            tail, abs=1e-4
        )


@pytest.mark.parametrize("miss", [0.2, 1e-5])
def test_false_negative_rate_at_threshold_is_within_miss_probability(miss):
    config = SimilarityConfig(miss_probability=miss)
    sets = make_overlapping_set_pairs(2000, 80, 10)
    band_keys = compute_band_keys(*sets, config)
    signatures = compute_signatures(*sets)
    verifier = PairVerifier(config)
    detected = [
        (band_keys[row] == band_keys[row + 1]).any()
        and len(verifier.survivors(signatures, row, np.array([row + 1])))
        for row in range(0, len(signatures), 2)
    ]
    assert 1 - np.mean(detected) <= miss
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.005)


def test_prunes_dissimilar_candidates_using_only_signatures():
    signatures = compute_signatures(*make_overlapping_set_pairs(500, 50, 25))
    verifier = PairVerifier(SimilarityConfig())
    for row in range(0, len(signatures), 2):
        assert not len(verifier.survivors(signatures, row, np.array([row + 1])))
    assert (
        len(
            PairVerifier(SimilarityConfig(threshold=1)).survivors(
                signatures, 0, np.array([0, 1])
            )
        )
        == 1
    )
