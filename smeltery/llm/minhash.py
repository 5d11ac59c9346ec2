"""Shingle sets, MinHash signatures and Bayesian pruning of candidate pairs."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    split_rows_by_size,
)
from smeltery.llm.words import hash_words, split_words

HASHES_PER_BATCH = 32
NUM_HASH_BATCHES = 8

_SHINGLES_IN_CACHE = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and recall settings for near-duplicate detection.

    Attributes:
        shingle_words: the number of words per shingle.
        threshold: the minimum Jaccard similarity between the shingle sets of near duplicates.
        miss_probability: the probability of missing a pair exactly at the threshold, split evenly
            between banding and pruning. More similar pairs are missed far less often.
        band_rows: the number of hashes per band. All must match for a pair to become a candidate.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    band_rows: int = 5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be positive")
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold must lie in (0, 1] and miss_probability in (0, 1)"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet the miss probability."""
        band_miss_rate = 1 - self.threshold**self.band_rows
        return (
            ceil(log(self.miss_probability / 2, band_miss_rate))
            if band_miss_rate
            else 1
        )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, in a ragged array.

    Texts are split on ASCII whitespace, and only A-Z are lower-cased. A text with fewer than
    `shingle_words` words yields one shingle of all its words, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = np.pad(hash_words(words.vocabulary)[words.codes], (0, shingle_words))
    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    text_lengths = np.repeat(words.lengths, counts)
    shingles = hashes[starts]
    for step in range(1, shingle_words):
        shingles = np.where(
            step < text_lengths,
            combine_hashes(shingles, hashes[starts + step]),
            shingles,
        )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], lengths_to_offsets(is_new)[offsets]


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int, seed: int
) -> np.ndarray:
    """Return each set's minimum under `num_hashes` permutations, or zeros for an empty set."""
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    multipliers = (
        combine_hashes(combine_hashes(np.arange(num_hashes), seed + 1), 1)
        >> np.uint64(32)
    ).astype(np.uint32) | 1
    minhashes = np.zeros((num_hashes, len(offsets) - 1), np.uint32)
    for start, end in split_rows_by_size(offsets, _SHINGLES_IN_CACHE):
        values = shingles[offsets[start] : offsets[end]].astype(np.uint32) | 1
        non_empty = start + np.flatnonzero(np.diff(offsets[start : end + 1]))
        set_starts = offsets[non_empty] - offsets[start]
        permuted = np.empty_like(values)
        for row, multiplier in zip(minhashes, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, permuted), set_starts
            )
    return minhashes.T


def compute_band_keys(
    shingles: np.ndarray, offsets: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return each set's LSH bucket key for each band."""
    num_bands = config.bands
    band_rows = config.band_rows
    minhashes = compute_minhashes(shingles, offsets, num_bands * band_rows, seed=0)
    keys = np.arange(num_bands)
    for row in range(band_rows):
        keys = combine_hashes(keys, minhashes[:, row::band_rows])
    return keys.view(np.int64)


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the MinHash signatures that `PairVerifier` compares, keeping 16 bits per hash.

    Banding uses different hashes, so candidate selection does not bias the comparison.
    """
    return (
        compute_minhashes(
            shingles, offsets, HASHES_PER_BATCH * NUM_HASH_BATCHES, seed=1
        )
        >> 1
    ).astype(np.int16)


class PairVerifier:
    """Prunes and verifies candidate pairs with BayesLSH-Lite (Satuluri and Parthasarathy, 2012)."""

    def __init__(self, config: SimilarityConfig) -> None:
        self._threshold = Fraction(str(config.threshold))
        # A pair at the threshold is pruned at most 1 / (1 - threshold) times as often as its
        # posterior implies, and it can be pruned after every batch.
        epsilon = (
            config.miss_probability / 2 / NUM_HASH_BATCHES * (1 - config.threshold)
        )
        self.least_matches = [
            sum(
                posterior <= epsilon
                for posterior in compute_similarity_posteriors(
                    num_hashes, config.threshold
                )
            )
            for num_hashes in range(
                HASHES_PER_BATCH,
                HASHES_PER_BATCH * NUM_HASH_BATCHES + 1,
                HASHES_PER_BATCH,
            )
        ]
        self.least_matches = np.minimum(
            self.least_matches, HASHES_PER_BATCH * np.arange(1, NUM_HASH_BATCHES + 1)
        )

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidate rows of `signatures` that may be similar to `row`, best match first.

        Signatures are compared one batch of hashes at a time. A candidate is pruned as soon as its
        posterior probability of reaching the threshold is negligible.
        """
        matches = np.zeros(len(candidates), int)
        for batch, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            columns = slice(batch * HASHES_PER_BATCH, (batch + 1) * HASHES_PER_BATCH)
            matches += (
                signatures[candidates, columns] == signatures[row, columns]
            ).sum(axis=1)
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates[np.argsort(-matches)]

    def confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sorted sets meet the Jaccard threshold, using exact arithmetic."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection = int(np.count_nonzero(merged[1:] == merged[:-1]))
        union = len(merged) - intersection
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )


def compute_similarity_posteriors(num_hashes: int, threshold: float) -> list[float]:
    """Return P(similarity >= threshold) given 0, 1, ... matches out of `num_hashes` hashes.

    Assumes a uniform prior, so each value is a beta tail probability: a sum of binomial terms.
    """
    trials, p_mismatch = num_hashes + 1, 1 - threshold
    terms = (
        comb(trials, k) * threshold**k * p_mismatch ** (trials - k)
        for k in range(trials)
    )
    return list(accumulate(terms))
