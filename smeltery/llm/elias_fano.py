"""Elias-Fano coding of non-decreasing integers, with random access and successor search.

For n values below u, the low log2(u / n) bits of each are stored verbatim. The high bits are stored
as unary-coded gaps, which takes about two more bits per value.
"""

import numpy as np

_HEADER_WORDS = 2
# The low bits of a value are fetched with one unaligned 64-bit read.
_MAX_LOW_BITS = 56


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a sequence as 64-bit words: length, low-bit width, then the low and high bits."""
    values, count = values.astype(np.uint64), len(values)
    max_value = int(values[-1]) if count else 0
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)

    low_bits = values & np.uint64(2**width - 1)
    bit_offsets = np.arange(count, dtype=np.uint64) * width
    word_indices = (bit_offsets >> 6).astype(np.int64)
    shifts = bit_offsets & 63
    low_words = np.zeros(_count_low_words(count, width), "<u8")
    np.add.at(low_words, word_indices, low_bits << shifts)
    np.add.at(low_words, word_indices + 1, low_bits >> 1 >> (63 - shifts))

    unary = np.zeros(((count + (max_value >> width)) // 64 + 1) * 64, bool)
    unary[(values >> width).astype(np.int64) + np.arange(count)] = True
    high_words = np.packbits(unary, bitorder="little").view("<u8")
    return np.concatenate([np.array([count, width], "<u8"), low_words, high_words])


class EliasFano:
    """A view of an encoded sequence. Low bits are read in place, e.g. from a memory-mapped file.

    The high bits are indexed on construction, a cost that one batch of queries amortizes.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.count, self._width = words[:_HEADER_WORDS].tolist()
        low_words, high_words = np.split(
            words[_HEADER_WORDS:], [_count_low_words(self.count, self._width)]
        )
        self._from_byte = np.ndarray(low_words.nbytes - 7, "<i8", low_words, strides=1)
        unary = np.unpackbits(high_words.view(np.uint8), bitorder="little").view(bool)
        ones = np.flatnonzero(unary)
        zeros = np.flatnonzero(~unary)
        self._highs = (ones - np.arange(len(ones))).astype(np.uint32)
        self._buckets = np.concatenate(
            [[0], zeros - np.arange(len(zeros)), [self.count]]
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at the given positions."""
        return self._highs[positions].astype(np.int64) << self._width | self._lows(
            positions
        )

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or `count` if there is none.

        The high bits select a bucket directly, which is then binary searched on the low bits.
        """
        bucket = np.minimum(targets >> self._width, len(self._buckets) - 2)
        positions = self._buckets[bucket]
        ends = self._buckets[bucket + 1]
        active = np.flatnonzero(positions < ends)
        start = positions[active]
        end = ends[active]
        target_lows = targets[active] & (2**self._width - 1)
        while len(active):
            mid = (start + end) >> 1
            is_below = self._lows(mid) < target_lows
            start = np.where(is_below, mid + 1, start)
            end = np.where(is_below, end, mid)
            positions[active] = start
            remaining = np.flatnonzero(start < end)
            active = active[remaining]
            start = start[remaining]
            end = end[remaining]
            target_lows = target_lows[remaining]
        return positions

    def _lows(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return self._from_byte[bit_offsets >> 3] >> (bit_offsets & 7) & (
            2**self._width - 1
        )


def _count_low_words(count: int, width: int) -> int:
    return count * width // 64 + 2
