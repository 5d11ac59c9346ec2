"""Folders on any file system that Spark can access: HDFS, an object store or a local disk."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder that can be inspected and renamed, but not deleted."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> Self:
        """Return the child entry `name`, which is deletable if this folder is."""
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    def fresh(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder. It is created on first write."""
        return OwnFolder(self.spark, self.child(f"{prefix}-{uuid4().hex}").path)

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the scheme, as catalogs require."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._open()
        return fs.exists(path)

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        fs, path = self._open()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the folder doesn't exist."""
        if not self.exists():
            return []
        fs, path = self._open()
        names = (entry.getPath().getName() for entry in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count_files(self) -> int:
        """Count the files in the folder recursively."""
        fs, path = self._open()
        return fs.getContentSummary(path).getFileCount()

    def count_bytes(self) -> int:
        """Return the total size in bytes of everything under this path."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def move_to(self, target: "Folder") -> None:
        """Rename this folder. The target must not exist yet."""
        fs, path = self._open()
        if target.exists() or not fs.rename(path, target._open()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. The file must not exist yet."""
        temp_file = self.fresh(".draft")
        fs, path = temp_file._open()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self.child(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        fs, path = self.child(name)._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _open(self):
        """Get the Hadoop FileSystem and Path through the JVM, as PySpark has no API for them."""
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class OwnFolder(Folder):
    """A folder that this run allocated with `Folder.fresh`. The library only deletes these."""

    def remove(self) -> None:
        """Delete the folder and its contents recursively."""
        fs, path = self._open()
        fs.delete(path, True)

    @contextmanager
    def removed_on_failure(self) -> Iterator[None]:
        """Delete the folder if the `with` block raises, so that no partial output remains."""
        try:
            yield
        except BaseException:
            self.remove()
            raise
