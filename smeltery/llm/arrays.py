"""Helpers for working with ragged arrays and Arrow batches inside tasks.

A ragged array is one flat array of values with `offsets`: row i is values[offsets[i]:offsets[i+1]].
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3 << 19
"""Bytes of text a task processes at a time. Its working arrays use about 40x as much memory."""


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the selected rows of a ragged array."""
    lengths = np.diff(offsets)[row_indices]
    return values[concat_ranges(offsets[row_indices], lengths)], lengths_to_offsets(
        lengths
    )


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_rows(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each row of a ragged array in float64, returning 0 for empty rows."""
    is_nonempty = np.diff(offsets) > 0
    reduced = np.zeros((len(is_nonempty), *values.shape[1:]))
    reduced[is_nonempty] = operation.reduceat(
        values, offsets[:-1][is_nonempty], axis=0, dtype=np.float64
    )
    return reduced


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def combine_hashes(state: np.ndarray, value: np.ndarray | int) -> np.ndarray:
    """Mix a value into 64-bit hashes. The result depends on the order values are mixed in."""
    # The multipliers come from SplitMix64.
    mixed = state.astype(np.uint64, copy=False) * np.uint64(0x9E3779B97F4A7C15)
    mixed = mixed + np.asarray(value).astype(np.uint64, copy=False)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed


def split_rows_by_size(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split a ragged array into (start, end) row ranges of up to roughly `size` values.

    Rows are never split, so a range may exceed `size` by less than the length of its last row.
    """
    total = max(int(offsets[-1]), 1)
    chunk_size = -(-total // -(-total // size))
    return pairwise(find_run_offsets(offsets[:-1] // chunk_size).tolist())


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `size` bytes of ``text`` each."""
    for batch in batches:
        # Workers are reused, and Arrow's pool would otherwise retain memory from earlier batches.
        pa.default_memory_pool().release_unused()
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        for start, end in split_rows_by_size(offsets, size):
            yield batch.slice(start, end - start)


def release_freed_memory() -> None:
    """Release freed memory to the OS so that a reused worker doesn't hold it through later jobs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of whole groups with their offsets. Input must be sorted by integer `keys`."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
        pending = [batch.slice(offsets[-1])]
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def column_to_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary column as a ragged byte array without copying the bytes."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column with one value per row."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an array column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def column_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)
