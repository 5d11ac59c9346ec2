"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

The levels hold the first, second and third words of the trigrams, sorted within each parent. A word
is stored as its id plus the last value of the previous context. This makes each level a single
monotone sequence, like the pointers that delimit its contexts. Each n-gram's smoothed probability
is quantised to one byte.
"""

from collections.abc import Callable

import numpy as np

from smeltery.llm import elias_fano
from smeltery.llm.arrays import lengths_to_offsets
from smeltery.llm.elias_fano import EliasFano
from smeltery.llm.files import mmap_arrays, save_arrays

CERTAIN, IMPOSSIBLE = 0, 255
_MIN_LOG10_PROBABILITY = -14.0
# The log-scale grid is finest near probability 1, which matters most for a text's probability.
PROBABILITIES = np.append(
    10 ** (_MIN_LOG10_PROBABILITY * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0.0
)
"""Lookup table from one-byte code to probability."""


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the nearest one-byte code for each positive probability."""
    scaled = np.sqrt(np.clip(np.log10(probabilities) / _MIN_LOG10_PROBABILITY, 0, 1))
    return np.rint(scaled * (IMPOSSIBLE - 1)).astype(np.uint8)


def write_trie(
    path: str,
    trigrams: np.ndarray,
    counts: np.ndarray,
    get_unigram_counts: Callable[[np.ndarray], np.ndarray],
    discounts: tuple[float, float],
) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie shard from trigram counts and write it to `path`.

    Word ids must be positive, and trigrams may repeat. All trigrams with the same bigram prefix
    must be in the same shard.

    Uses interpolated absolute discounting: each bigram or trigram count is reduced by its level's
    discount, and the context redistributes that mass to the lower-order model. Returns the first
    words and the number of distinct words that follow each of them in this shard.
    """
    arrays, levels = {}, []
    nodes = np.zeros(len(trigrams), np.int64)
    num_parents = 1
    for level, words in enumerate(trigrams.T):
        radix = int(words.max(initial=0)) + 1
        keys, nodes = np.unique(nodes * radix + words, return_inverse=True)
        parents, word_ids = np.divmod(keys, radix)
        pointers = lengths_to_offsets(np.bincount(parents, minlength=num_parents))
        bases = lengths_to_offsets(np.append(0, word_ids)[pointers[1:]])
        arrays[f"pointers{level}"] = elias_fano.encode(pointers)
        arrays[f"words{level}"] = elias_fano.encode(
            np.append(0, bases[parents] + word_ids)
        )
        levels.append(
            (parents, word_ids, np.bincount(nodes, counts), np.diff(pointers))
        )
        num_parents = len(keys)

    (
        (_, first_words, _, _),
        (bigram_parents, _, bigram_counts, unigram_fanout),
        (trigram_parents, _, trigram_counts, bigram_fanout),
    ) = levels
    save_arrays(
        path,
        **arrays,
        bigram=quantise(
            (bigram_counts - discounts[0])
            / get_unigram_counts(first_words)[bigram_parents]
        ),
        backoff=quantise(discounts[1] * bigram_fanout / bigram_counts),
        trigram=quantise(
            (trigram_counts - discounts[1]) / bigram_counts[trigram_parents]
        ),
    )
    return first_words, unigram_fanout


class Trie:
    """Memory-mapped reader for a shard written by `write_trie`."""

    def __init__(self, path: str) -> None:
        self._arrays = mmap_arrays(path)
        self._levels = [
            (
                EliasFano(self._arrays[f"pointers{level}"]),
                EliasFano(self._arrays[f"words{level}"]),
            )
            for level in range(3)
        ]

    def look_up(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the bigram(u v), backoff(u v) and trigram(u v w) codes for each row (u, v, w)."""
        codes = np.tile(
            np.array([IMPOSSIBLE, CERTAIN, IMPOSSIBLE], np.uint8), (len(trigrams), 1)
        )
        rows = np.arange(len(trigrams))
        rows, nodes = self._descend(0, trigrams, rows, np.zeros(1, np.int64))
        rows, nodes = self._descend(1, trigrams, rows, nodes)
        codes[rows, 0] = self._arrays["bigram"][nodes]
        codes[rows, 1] = self._arrays["backoff"][nodes]
        rows, nodes = self._descend(2, trigrams, rows, nodes)
        codes[rows, 2] = self._arrays["trigram"][nodes]
        return codes

    def _descend(
        self, level: int, trigrams: np.ndarray, rows: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows whose word is a child of their context, and the matching child nodes."""
        pointers, words = self._levels[level]
        starts = pointers.at(contexts)
        ends = pointers.at(contexts + 1)
        targets = words.at(starts) + trigrams[rows, level]
        positions = np.minimum(words.successor(targets), ends)
        found = (positions > starts) & (words.at(positions) == targets)
        return rows[found], positions[found] - 1
