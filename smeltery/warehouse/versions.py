"""Version history of fully overwritten tables, for catalogs without native snapshots."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from smeltery.warehouse.base import Partition
from smeltery.warehouse.folder import FolderWarehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot.

    Attributes:
        operation: "replace", "rollback", or "found" for existing data written without a version.
        label: a description of the snapshot's contents.
        rows_written: the number of rows written by an overwrite.
        run: the run that performed the overwrite, or that the rollback reverted.
    """

    number: int
    operation: str
    label: str
    path: str
    schema: dict
    rows_written: int | None = None
    run: str | None = None


class VersionedTable:
    """A table that supports time travel to any overwrite by version number.

    A `FolderWarehouse` already writes each overwrite to a separate directory. This class tracks
    those directories in a version log, stored as one small file per version next to the data, so
    that the history persists across sessions.
    """

    def __init__(self, warehouse: FolderWarehouse, table: str):
        self.warehouse = warehouse
        self.table = table
        self._list = warehouse.home(table).child("versions")
        self._count = len(self._list.names())

    @property
    def versions(self) -> list[Version]:
        """All versions, oldest first."""
        return [self._version(number) for number in range(1, self._count + 1)]

    def commit(self, df: DataFrame, label: str = "", run: str | None = None) -> Version:
        """Overwrite the table with `df` as a new version.

        If `run` is given, the previous contents are also retained so the run can be rolled back.
        """
        staged_dir, row_count = self.warehouse.stage(df, self.table)
        if run:
            self._keep_current_rows()
        return self._add("replace", label, staged_dir.path, df.schema, row_count, run)

    def commit_each(
        self, df: DataFrame, column: str, values: Sequence[Partition]
    ) -> None:
        """Commit the rows for each given value of `column` as a version labelled with that value."""
        staged = self.warehouse.stage_each(df, self.table, column, values)
        for value, (staged_dir, row_count) in zip(values, staged):
            self._add("replace", str(value), staged_dir.path, df.schema, row_count)

    def roll_back_to(self, number: int, run: str | None = None) -> Version:
        """Restore an earlier snapshot as a new version, without copying any data."""
        target = self._version(number)
        return self._add(
            "rollback",
            target.label,
            target.path,
            StructType.fromJson(target.schema),
            run=run,
        )

    def runs(self) -> dict[str, Version]:
        """Return the latest version written by each run that hasn't been rolled back."""
        latest = {version.run: version for version in self.versions if version.run}
        return {
            run: version
            for run, version in latest.items()
            if version.operation == "replace"
        }

    def undo(self, run: str) -> Version:
        """Restore the table to its state before `run`, or empty it if the run created it."""
        version_number = self.runs()[run].number
        if version_number > 1:
            return self.roll_back_to(version_number - 1, run)
        empty_df = self.read(version_number).where("false")
        staged_dir, _ = self.warehouse.stage(empty_df, self.table)
        return self._add("rollback", "", staged_dir.path, empty_df.schema, run=run)

    def read(self, number: int) -> DataFrame:
        """Read the table as of the given version."""
        version = self._version(number)
        schema = StructType.fromJson(version.schema)
        return self.warehouse.spark.read.schema(schema).parquet(version.path)

    def _keep_current_rows(self) -> None:
        """Record unversioned data written by another job as a version.

        Partitions can have arbitrary locations, so they are first copied into one directory.
        """
        if not self.warehouse.exists(self.table):
            return
        path = self.warehouse.location(self.table)
        if self._count and path == self._version(self._count).path:
            return
        current_df = self.warehouse.read(self.table)
        if self.warehouse.partition_column(self.table):
            path = self.warehouse.stage(current_df, self.table)[0].path
        self.warehouse.spare(self.table)
        self._record(Version(0, "found", "", path, current_df.schema.jsonValue()))

    def _version(self, number: int) -> Version:
        if not 1 <= number <= self._count:
            raise LookupError(f"{self.table} has no version {number}")
        return Version(**json.loads(self._list.read_text(f"{number:08d}.json")))

    def _add(
        self,
        operation: str,
        label: str,
        path: str,
        schema: StructType,
        rows_written: int | None = None,
        run: str | None = None,
    ) -> Version:
        entry = Version(
            0, operation, label, path, schema.jsonValue(), rows_written, run
        )
        version = self._record(entry)
        self.warehouse.attach(self.table, path, schema)
        log.info(
            "table=%s version=%d operation=%s", self.table, version.number, operation
        )
        return version

    def _record(self, entry: Version) -> Version:
        """Write `entry` as the next version. Fails if a concurrent writer took that number."""
        version = replace(entry, number=self._count + 1)
        self._list.write_text(f"{version.number:08d}.json", json.dumps(asdict(version)))
        self._count = version.number
        return version
