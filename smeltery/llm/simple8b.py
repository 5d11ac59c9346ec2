"""Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, 2010).

A 64-bit word holds a 4-bit selector and as many equal-width ids as fit in the other 60 bits. Words
never span two blocks of `BLOCK_SIZE` ids, so packing is vectorised across blocks and each block can
be decoded independently. An id wider than 20 bits would reduce packing density, so its slot holds
`ESCAPE` and the id itself is stored in a separate escape list.
"""

from dataclasses import dataclass

import numpy as np

from smeltery.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 1024
ESCAPE = (1 << 20) - 1

# Ids per word and bits per id, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_SELECTOR_SHIFT = np.uint64(60)
_OVERFLOW_WIDTH = 255


@dataclass(frozen=True)
class PackedIds:
    """A Simple-8b encoded sequence of ids.

    Attributes:
        words: the packed 64-bit words.
        word_offsets: each block's start offset in `words`, followed by the final end offset.
        escapes: the ids that were too wide for a slot, in order.
        escape_offsets: each block's start offset in `escapes`, followed by the final end offset.
    """

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in [`start`, `stop`), reading only the blocks that contain them."""
        num_blocks = len(self.word_offsets) - 1
        stop = num_blocks * BLOCK_SIZE if stop is None else stop
        start_block = min(start // BLOCK_SIZE, num_blocks)
        end_block = min(-(-stop // BLOCK_SIZE), num_blocks)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[end_block]
        ]
        selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
        id_offsets = lengths_to_offsets(COUNTS[selectors])
        ids = np.zeros(id_offsets[-1], np.uint32)
        for selector in _nonzero_width_selectors(selectors):
            word_indices = np.flatnonzero(selectors == selector)
            packed_words = words[word_indices]
            starts = id_offsets[word_indices]
            width = int(WIDTHS[selector])
            for slot in range(COUNTS[selector]):
                ids[starts + slot] = (
                    packed_words >> np.uint64(slot * width)
                ) & np.uint64(2**width - 1)
        ids[ids == ESCAPE] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        return ids[start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE]


def pack(ids: np.ndarray) -> PackedIds:
    """Encode ids greedily, packing as many into each word as any selector allows."""
    escape_indices = np.flatnonzero(ids >= ESCAPE)
    slot_values = np.minimum(ids, ESCAPE)
    best_selectors = _find_densest_selectors(slot_values)
    word_starts = _find_word_starts(best_selectors)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in _nonzero_width_selectors(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        packed_words = words[word_indices]
        starts = word_starts[word_indices]
        width = int(WIDTHS[selector])
        for slot in range(COUNTS[selector]):
            packed_words |= slot_values[starts + slot].astype(np.uint64) << np.uint64(
                slot * width
            )
        words[word_indices] = packed_words
    block_bounds = np.arange(0, len(ids) + BLOCK_SIZE, BLOCK_SIZE)
    return PackedIds(
        words,
        np.searchsorted(word_starts, block_bounds),
        ids[escape_indices],
        np.searchsorted(escape_indices, block_bounds),
    )


def _nonzero_width_selectors(selectors: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS)


def _find_densest_selectors(slot_values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most ids into a word starting at each position."""
    padding = -len(slot_values) % BLOCK_SIZE
    bit_widths = np.frexp(slot_values.astype(np.float32))[1].astype(np.uint8)
    blocks = np.pad(bit_widths, (0, padding), constant_values=_OVERFLOW_WIDTH).reshape(
        -1, BLOCK_SIZE
    )
    max_widths = np.pad(
        blocks, ((0, 0), (0, COUNTS[0])), constant_values=_OVERFLOW_WIDTH
    )
    best_selectors = np.full(blocks.shape, len(COUNTS), np.uint8)
    window_size = 1
    # If a selector fits, so do all with fewer ids, and the count at most doubles at each step.
    for count, width in zip(COUNTS[::-1].tolist(), WIDTHS[::-1].tolist()):
        step, window_size = count - window_size, count
        max_widths[:, :BLOCK_SIZE] = np.maximum(
            max_widths[:, :BLOCK_SIZE], max_widths[:, step : BLOCK_SIZE + step]
        )
        best_selectors -= max_widths[:, :BLOCK_SIZE] <= width
    return best_selectors.ravel()[: len(slot_values)]


def _find_word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first id, advancing all blocks by one word per iteration."""
    is_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_SIZE > 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_start)
