"""Direct file I/O from tasks, on storage shared by all executors.

Paths must be absolute and include a file system scheme, as returned by `Folder.absolute_path`.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from smeltery.sources.folders import Folder


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create a folder for task output and return its absolute path. Raise if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} already holds files")
    folder.create()
    return folder.absolute_path()


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A retried task overwrites the file from its earlier attempt."""
    filesystem, target_path = _resolve_filesystem(path)
    temp_path = f"{target_path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, target_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading, memory-mapping it if the file system is locally mounted."""
    filesystem, source_path = _resolve_filesystem(path)
    return filesystem.open_input_file(source_path)


def save_arrays(path: str, **arrays: np.ndarray) -> None:
    """Save named one-dimensional arrays as a single-row Arrow file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )
    with create_file(path) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)


def mmap_arrays(path: str) -> dict[str, np.ndarray]:
    """Load arrays written by `save_arrays` as read-only views of the memory-mapped file."""
    with open_file(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )
