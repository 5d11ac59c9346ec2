"""Shuffle large numbers of small integers by packing them into one binary payload per destination.

One row per token would take about 40 bytes, whereas a frequent word takes one byte as a varint.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from smeltery.llm.arrays import (
    to_binary_column,
    column_to_bytes,
    lengths_to_offsets,
    find_run_offsets,
    split_rows_by_size,
)

MESSAGE_SCHEMA = "shard bigint, chunk bigint, payload binary"


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 varints. Return the bytes and each value's offset."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        encoded[positions] = values.astype(np.uint8) | 128
        pending = np.flatnonzero(values > 127)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    encoded[offsets[1:] - 1] &= 127
    return encoded, offsets


def decode_varints(encoded: np.ndarray) -> np.ndarray:
    """Decode the bytes produced by `encode_varints` into integers."""
    positions = np.flatnonzero(encoded < 128)
    values = encoded[positions].astype(np.int64)
    pending = np.flatnonzero(encoded[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | encoded[positions] & 127
        still_pending = np.flatnonzero(encoded[positions - 1] > 127)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Partition 64-bit hashes into `num_shards` equal ranges. Sorted hashes give sorted shards."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(
        np.min_scalar_type(num_shards)
    )


def pack_messages(chunk: int, shards: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """Pack rows of integers into one message per shard. `shards` must be sorted."""
    encoded, offsets = encode_varints(rows.ravel())
    run_offsets = find_run_offsets(shards)
    payloads = to_binary_column(
        encoded, offsets[run_offsets * (rows.size // max(len(rows), 1))]
    )
    return address(shards[run_offsets[:-1]], chunk, payloads)


def address(
    shard: np.ndarray | int, chunk: np.ndarray | int, payloads: pa.Array
) -> pa.RecordBatch:
    """Attach shard and chunk ids to payloads, returning a batch that matches `MESSAGE_SCHEMA`."""
    key_columns = [np.full(len(payloads), key, np.int64) for key in (shard, chunk)]
    return pa.record_batch([*key_columns, payloads], ["shard", "chunk", "payload"])


def unpack_messages(
    messages: pa.RecordBatch, width: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages into rows of `width` integers. Return them and each message's row offset."""
    encoded, offsets = column_to_bytes(messages["payload"])
    return (
        decode_varints(encoded).reshape(-1, width),
        lengths_to_offsets(encoded < 128)[offsets] // width,
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split message batches into slices with about `target_bytes` of payload each."""
    for batch in batches:
        for start, end in split_rows_by_size(
            column_to_bytes(batch["payload"])[1], target_bytes
        ):
            yield batch.slice(start, end - start)


def gather_counts(
    batches: Iterable[pa.RecordBatch],
    width: int,
    merge_counts: Callable[[np.ndarray], np.ndarray],
    expected_rows: int,
) -> np.ndarray:
    """Collect a shard's count rows, merging them incrementally if they far exceed `expected_rows`.

    Every chunk sends a row for a hot key, but memory use depends only on the distinct keys.
    """
    parts = [np.empty((0, width), np.int64)]
    max_rows = 2 * expected_rows
    for batch in rebatch_by_size(batches, width * expected_rows):
        parts.append(unpack_messages(batch, width)[0])
        if sum(map(len, parts)) > max_rows:
            parts = [merge_counts(np.concatenate(parts))]
            max_rows = max(max_rows, 2 * len(parts[0]))
    return np.concatenate(parts)


def concat_payloads(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Concatenate all message payloads into a single byte array."""
    return np.concatenate(
        [np.empty(0, np.uint8), *(column_to_bytes(b["payload"])[0] for b in batches)]
    )
