"""Read and write token ids as Simple-8b files, ordered by document id.

Each task tokenizes one range partition into one file. A file is a sequence of segments, each
storing whole documents as a header followed by the little-endian arrays in `_LAYOUT`. The manifest
is written last and lists the files in order with their starting token offsets.
"""

import json
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from smeltery import settings
from smeltery.llm.arrays import release_freed_memory, slice_text_batches
from smeltery.llm.corpus import select_ids_and_texts, materialize_step
from smeltery.llm.files import create_file, create_output_folder, open_file
from smeltery.llm.simple8b import PackedIds, pack
from smeltery.llm.tokenizing import TextEncoder, load_tokenizer
from smeltery.reporting import create_report_df
from smeltery.sources.folders import Folder

MANIFEST_FILE = "manifest.json"

_MAGIC = b"SIMPLE8B"
_LAYOUT = {
    "doc_ids": "<i8",
    "doc_offsets": "<i8",
    "words": "<u8",
    "word_offsets": "<u4",
    "escapes": "<u4",
    "escape_offsets": "<u4",
}
_HEADER_FORMAT = f"<8s{len(_LAYOUT)}Q"


@dataclass(frozen=True)
class Segment:
    """A block of consecutive documents: their ids (nulls first), offsets and packed token ids."""

    doc_ids: pa.Array
    doc_offsets: np.ndarray
    packed: PackedIds

    def document(self, index: int) -> np.ndarray:
        """Return one document's token ids without decoding the whole segment."""
        return self.packed.decode(*self.doc_offsets[index : index + 2].tolist())

    def to_bytes(self) -> bytes:
        """Serialize the segment, with padding to keep the next segment's words 8-byte aligned."""
        arrays = vars(self.packed) | {
            "doc_ids": self.doc_ids.drop_null().to_numpy(),
            "doc_offsets": self.doc_offsets,
        }
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, *(len(arrays[name]) for name in _LAYOUT)
        )
        body = b"".join(
            arrays[name].astype(dtype).tobytes() for name, dtype in _LAYOUT.items()
        )
        return header + body + bytes(-len(body) % 8)


def read_segments(path: str) -> Iterator[Segment]:
    """Yield a file's segments. Raises ValueError if it is truncated or not a token file."""
    with open_file(path) as source:

        def read_exact(size: int) -> bytes:
            if size > source.size() - source.tell():
                raise ValueError(f"{path} ends inside a segment")
            return source.read(size)

        while source.tell() < source.size():
            magic, *lengths = struct.unpack(
                _HEADER_FORMAT, read_exact(struct.calcsize(_HEADER_FORMAT))
            )
            if magic != _MAGIC:
                raise ValueError(f"{path} is no token file")
            arrays = {
                name: np.frombuffer(
                    read_exact(length * np.dtype(dtype).itemsize), dtype
                )
                for (name, dtype), length in zip(_LAYOUT.items(), lengths)
            }
            read_exact(-source.tell() % 8)
            non_null_ids, offsets = pa.array(arrays.pop("doc_ids")), arrays.pop(
                "doc_offsets"
            )
            null_ids = pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64())
            yield Segment(
                pa.concat_arrays([null_ids, non_null_ids]), offsets, PackedIds(**arrays)
            )


def write_token_files(
    docs: DataFrame, path: str, end_id: int, tokenizer_path: str | None = None
) -> int:
    """Tokenize all texts, append `end_id` to each, and write them to the empty folder `path`.

    Returns the number of tokens written. Null texts are treated as empty and produce only `end_id`.
    Null document ids sort first. Rows with duplicate ids are all written, ordered by text hash.
    Texts are never truncated, other columns are ignored, and empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer_json = load_tokenizer(tokenizer_path)
    folder = create_output_folder(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches)
        if (first_batch := next(slices, None)) is None:
            return
        encoder = TextEncoder(tokenizer_json)
        tokens_written = 0
        name = f"tokens-{TaskContext.get().partitionId():08d}.s8b"
        with create_file(f"{folder}/{name}") as stream:
            for batch in chain([first_batch], slices):
                ids, offsets = encoder.encode(batch["text"])
                ids = np.insert(ids, offsets[1:], end_id)
                offsets += np.arange(len(offsets))
                stream.write(Segment(batch["doc_id"], offsets, pack(ids)).to_bytes())
                tokens_written += len(ids)
        del encoder
        release_freed_memory()
        yield pa.record_batch({"name": [name], "ids": [tokens_written]})

    sort_keys = ["doc_id", xxhash64("text")]
    files_df = (
        select_ids_and_texts(docs)
        .repartitionByRange(settings.shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, "name string, ids bigint")
    )
    entries, start = [], 0
    for name, count in sorted(materialize_step(files_df).rows.collect()):
        entries.append({"name": name, "start": start, "ids": count})
        start += count
    Folder(spark, folder).write_text(
        MANIFEST_FILE, json.dumps({"end_id": end_id, "files": entries})
    )
    return start


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode a folder of token files into one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` (CRC-32
    of the token ids as little-endian 32-bit integers) and, if `with_ids` is set, ``ids``.
    """
    folder = Folder(spark, path)
    root = folder.absolute_path()
    entries = json.loads(folder.read_text(MANIFEST_FILE))["files"]

    def read_file(name: str, start: int, count: int) -> Iterator[pa.RecordBatch]:
        expected_end = start + count
        for segment in read_segments(f"{root}/{name}"):
            ids, offsets = (
                segment.packed.decode().astype("<u4", copy=False),
                segment.doc_offsets,
            )
            columns = {
                "doc_id": segment.doc_ids,
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[a:b]) for a, b in pairwise(offsets.tolist())
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(offsets, ids.astype(np.int64))
            yield pa.record_batch(columns)
            start += len(ids)
        if start != expected_end:
            raise ValueError(
                f"{name} doesn't hold the {count} ids that the manifest lists"
            )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(*entry.values())

    file_rows = [(entry["name"], entry["start"], entry["ids"]) for entry in entries]
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return (
        create_report_df(spark, file_rows, "name string, start bigint, ids bigint")
        .repartition(max(len(file_rows), 1))
        .mapInArrow(read_files, schema + ", ids array<bigint>" * with_ids)
    )
