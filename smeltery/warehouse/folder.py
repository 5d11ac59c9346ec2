"""Parquet tables in Spark's session catalog, overwritten by switching to a new location."""

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructField, StructType

from smeltery.sources.folders import Folder, OwnFolder
from smeltery.sources.scratch import observe, write_parquet
from smeltery.warehouse import ddl
from smeltery.warehouse.base import TABLE_PROPERTIES, Partition, Warehouse, split_name
from smeltery.warehouse.merging import EFFECT, MergeCounts, MergeRule

SESSION_CATALOG = "spark_catalog"

_DATA = "data"
_PART = "staged_part"


class FolderWarehouse(Warehouse):
    """External Parquet tables in the session catalog. Assumes a single writer per table.

    Every write is staged in a new folder under ``<namespace location>/<table>/`` and registered in
    the catalog only when complete. No data is moved or overwritten, so in-flight readers keep a
    consistent snapshot. Replaced folders are retained until `reclaim` is called. Folders from
    earlier runs are never deleted; `leftovers` lists them.

    Missing namespaces are created under `root`, by default in ``spark.sql.warehouse.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        super().__init__(spark, SESSION_CATALOG, "parquet", prefix)
        self.root = root
        self._namespaces: dict[str, Folder] = {}
        self._in_use: dict[str, dict[str, OwnFolder]] = defaultdict(dict)
        self._replaced: dict[str, list[OwnFolder]] = defaultdict(list)

    def publish(
        self,
        rows: DataFrame,
        table: str,
        partition_by: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> int:
        folder, count = self.stage(rows, table, partition_by)
        self.attach(table, folder.path, rows.schema, partition_by, properties)
        self._switch_to(
            table, _partition_folders(folder) if partition_by else {"": folder}
        )
        return self._report_written(table, count)

    def publish_in_turn(
        self, rows: DataFrame, table: str, column: str, values: Sequence[Partition]
    ) -> Iterator[int]:
        for folder, count in self.stage_each(rows, table, column, values):
            self.attach(table, folder.path, rows.schema)
            self._switch_to(table, {"": folder})
            yield self._report_written(table, count)

    def replace_partitions(
        self, rows: DataFrame, table: str, column: str, values: Collection[Partition]
    ) -> int:
        folder, count = self.stage(rows, table, column)
        staged = _partition_folders(folder)
        if unexpected := staged.keys() - set(map(str, values)):
            folder.remove()
            raise ValueError(
                f"rows for {table} lie outside the replaced partitions: {unexpected}"
            )
        name = self.qualified(table)
        existing_specs = self._partitions(table)
        for value, subfolder in staged.items():
            spec = _partition_clause(column, value)
            action = f"{spec} SET" if spec in existing_specs else f"ADD {spec}"
            self.spark.sql(
                f"ALTER TABLE {name} {action} LOCATION {ddl.string_literal(subfolder.path)}"
            )
            self._retire(table, value)
            self._in_use[table][value] = subfolder
        self.drop_partitions(table, column, [v for v in values if str(v) not in staged])
        return self._report_written(table, count)

    def drop_partitions(
        self, table: str, column: str, values: Collection[Partition]
    ) -> None:
        for value in values:
            spec = _partition_clause(column, value)
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {spec}")
            self._retire(table, str(value))
        self._after_commit(table)

    def reclaim(self, table: str) -> None:
        for folder in self._replaced.pop(table, []):
            folder.remove()

    def spare(self, table: str) -> None:
        """Permanently exclude the table's current folders from cleanup by `reclaim`."""
        self._in_use.pop(table, None)

    def location(self, table: str) -> str:
        """Return the table's current storage location."""
        return unquote(self._details(self.qualified(table))["location"])

    def leftovers(self, table: str, keep: Iterable[str] = ()) -> list[str]:
        """List the table's orphaned folders, which hold neither current data nor a path in `keep`.

        A dropped or replaced partition is listed even if others from the same write are in use.
        The folders are safe to delete once the table has no active readers or writers.
        """
        table_root = self.home(table)
        details = self._details(self.qualified(table))
        live_paths = [*keep, *self._partition_paths(table).values()]
        if not details.get("partition_columns"):
            live_paths.append(details["location"])
        # Each write has a unique folder name, so paths are compared by suffix regardless of root.
        live_suffixes = {tuple(path.rstrip("/").split("/")[-2:]) for path in live_paths}
        fully_referenced = {suffix[-1] for suffix in live_suffixes}
        referenced = {
            segment
            for path in (*live_paths, details["location"])
            for segment in path.split("/")
        }

        orphaned = []
        for name in (entry for entry in table_root.names() if entry.startswith(_DATA)):
            folder = table_root.child(name)
            if name not in referenced:
                orphaned.append(folder)
            elif name not in fully_referenced:
                stale = (
                    entry
                    for entry in folder.names()
                    if (name, entry) not in live_suffixes
                )
                orphaned += map(folder.child, stale)
        return [folder.path for folder in orphaned]

    def home(self, table: str) -> Folder:
        """Return the root folder for all of a table's writes, creating its namespace if needed."""
        namespace, name = split_name(table)
        if namespace not in self._namespaces:
            qualified = self.qualified(namespace)
            location = (
                f"LOCATION {ddl.string_literal(f'{self.root}/{namespace}')}"
                if self.root
                else ""
            )
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {qualified} {location}")
            details = dict(self.spark.sql(f"DESCRIBE NAMESPACE {qualified}").collect())
            self._namespaces[namespace] = Folder(
                self.spark, unquote(details["Location"])
            )
        return self._namespaces[namespace].child(name)

    def stage(
        self, rows: DataFrame, table: str, partition_by: str | None = None
    ) -> tuple[OwnFolder, int]:
        """Write rows to a new folder not yet visible to readers; return it and the row count."""
        folder = self.home(table).fresh(_DATA)
        return folder, write_parquet(rows, folder, partition_by)["count"]

    def stage_each(
        self, rows: DataFrame, table: str, column: str, values: Sequence[Partition]
    ) -> list[tuple[OwnFolder, int]]:
        """Stage the rows for each value of `column` in a separate folder, using a single write."""
        if not values:
            return []
        filtered_df = rows.where(col(column).isin(*values)).withColumn(
            _PART, col(column)
        )
        folder, _ = self.stage(filtered_df, table, _PART)
        staged_df = self.spark.read.schema(filtered_df.schema).parquet(folder.path)
        counts = dict(staged_df.groupBy(_PART).count().collect())
        partitions = [
            (folder.child(f"{_PART}={value}"), counts.get(value, 0)) for value in values
        ]
        for subfolder, _ in partitions:
            subfolder.create()
        return partitions

    def attach(
        self,
        table: str,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Register the Parquet data at `path` as the table, without copying it."""
        self.home(table)
        name = self.qualified(table)
        existing = self._details(name) if self.exists(table) else {}
        existing_props = existing.get("table_properties", {})
        merged_props = {**TABLE_PROPERTIES, **existing_props, **(properties or {})}
        location = (
            f"LOCATION {ddl.string_literal(Folder(self.spark, path).absolute_path())}"
        )
        definition = f"{ddl.table_definition(schema, self.provider, partition_by, merged_props)} {location}"
        if not existing and not partition_by:
            self.spark.sql(f"CREATE TABLE {name} {definition}")
        elif (
            not partition_by
            and merged_props == existing_props
            and self._is_plain_parquet(name, existing, schema)
        ):
            self.spark.sql(f"ALTER TABLE {name} SET {location}")
        elif existing and existing["type"] != "EXTERNAL":
            raise ValueError(
                f"{table} is no external table; redefining it would delete its data"
            )
        else:
            self._redefine(table, definition, is_partitioned=bool(partition_by))
        self._after_commit(table)

    def _merge(self, rows: DataFrame, table: str, rule: MergeRule) -> MergeCounts:
        """Merge by rewriting the entire table."""
        target_df = self.read(table)
        joined_df, observation = observe(
            rule.pair(target_df, rows, "full"), **MergeCounts.aggregates()
        )
        action = col(EFFECT)
        output_row = when(action.isNull(), col("old")).when(~rule.removes(), col("new"))
        merged_df = (
            joined_df.select(output_row.alias("row"))
            .where(isnotnull("row"))
            .select("row.*")
        )
        self.publish(merged_df, table)
        metrics = observation.get
        return MergeCounts(metrics["inserted"], metrics["updated"], metrics["deleted"])

    def _create_empty(self, table: str, definition: str) -> None:
        name = self.qualified(table)
        folder = self.home(table).fresh(_DATA)
        folder.create()
        self.spark.sql(
            f"CREATE TABLE {name} {definition} LOCATION {ddl.string_literal(folder.path)}"
        )
        self._after_commit(table)

    def _add_columns(self, table: str, fields: Sequence[StructField]) -> None:
        super()._add_columns(table, fields)
        self._after_commit(table)

    def _after_commit(self, table: str) -> None:
        """Hook called after a table definition changes. A no-op when there is a metastore."""

    def _details(self, name: str, partition_spec: str = "") -> dict:
        metadata_df = self.spark.sql(
            f"DESCRIBE EXTENDED {name} {partition_spec} AS JSON"
        )
        return json.loads(metadata_df.collect()[0][0])

    def _partitions(self, table: str) -> set[str]:
        """Return the ``PARTITION`` spec for each partition of a partitioned table."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table)}"
        ).collect()
        return {
            _partition_clause(*row.partition.split("=", 1)) for row in partition_rows
        }

    def _partition_paths(self, table: str) -> dict[str, str]:
        """Map each partition spec to its location. Empty for an unpartitioned table."""
        name = self.qualified(table)
        if not self._details(name).get("partition_columns"):
            return {}
        return {
            spec: self._details(name, spec)["location"]
            for spec in self._partitions(table)
        }

    def _is_plain_parquet(self, name: str, details: dict, schema: StructType) -> bool:
        if details.get("provider") != "parquet" or "num_buckets" in details:
            return False
        table_cols = [
            tuple(row[:2]) for row in self.spark.sql(f"DESCRIBE {name}").collect()
        ]
        return table_cols == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]

    def _redefine(self, table: str, definition: str, is_partitioned: bool) -> None:
        """Build a staging table, and rename it to `table` only when it is complete."""
        staging_table = f"{table}_new_{uuid4().hex[:8]}"
        try:
            self.spark.sql(f"CREATE TABLE {self.qualified(staging_table)} {definition}")
            if is_partitioned:
                self.spark.catalog.recoverPartitions(self.qualified(staging_table))
            if self.exists(table):
                self._exchange(table, staging_table)
            else:
                self._rename(staging_table, table)
        except BaseException:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(staging_table)}")
            raise

    def _exchange(self, table: str, staging_table: str) -> None:
        """Swap in `staging_table` for `table`. This takes two renames in the session catalog."""
        backup_table = f"{table}_old_{uuid4().hex[:8]}"
        self._rename(table, backup_table)
        try:
            self._rename(staging_table, table)
        except BaseException:
            self._rename(backup_table, table)
            raise
        self.spark.sql(f"DROP TABLE {self.qualified(backup_table)}")

    def _rename(self, table: str, new_name: str) -> None:
        relative_name = self.qualified(new_name).split(".", 1)[1]
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} RENAME TO {relative_name}")

    def _switch_to(self, table: str, folders: dict[str, OwnFolder]) -> None:
        self._replaced[table] += self._in_use[table].values()
        self._in_use[table] = folders

    def _retire(self, table: str, value: str) -> None:
        if folder := self._in_use[table].pop(value, None):
            self._replaced[table].append(folder)


def _partition_clause(column: str, value: Partition | str) -> str:
    return f"PARTITION ({ddl.equals(column, value)})"


def _partition_folders(folder: OwnFolder) -> dict[str, OwnFolder]:
    return {name.partition("=")[2]: folder.child(name) for name in folder.names()}
