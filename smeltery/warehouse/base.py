"""The catalog-independent interface for table operations."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import astuple
from datetime import date
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from smeltery.sources.scratch import observe
from smeltery.warehouse import ddl
from smeltery.warehouse.merging import MergeCounts, MergeRule

log = logging.getLogger(__name__)

# Default properties for every published table.
TABLE_PROPERTIES = {"format-version": "2"}

Partition = int | date
"""The value of a table's partition column."""


class Warehouse(ABC):
    """Manages the tables of one catalog. A `prefix` on every namespace isolates trial runs."""

    def __init__(
        self, spark: SparkSession, catalog: str, provider: str, prefix: str = ""
    ):
        self.spark = spark
        self.catalog = catalog
        self.provider = provider
        self.prefix = prefix

    def qualified(self, name: str) -> str:
        """Return the fully qualified, quoted name of a table or namespace."""
        return ".".join(
            map(ddl.identifier, [self.catalog, *(self.prefix + name).split(".")])
        )

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table, picking up commits from streams and other sessions."""
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def properties(self, table: str) -> dict[str, str]:
        """Return the table's properties, or an empty dict if it doesn't exist."""
        if not self.exists(table):
            return {}
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        )

    def partition_column(self, table: str) -> str | None:
        """Return the table's partition column, or None if it is unpartitioned."""
        metadata = self.spark.sql(f"DESCRIBE {self.qualified(table)}").collect()
        names = dropwhile(
            lambda name: name != "# Partition Information", (r[0] for r in metadata)
        )
        return next((name for name in names if not name.startswith("#")), None)

    @abstractmethod
    def publish(
        self,
        rows: DataFrame,
        table: str,
        partition_by: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> int:
        """Create the table and its namespace, or replace the table's data and schema together.

        `rows` may be read from the table itself. Existing properties are preserved. Returns the
        number of rows written, which is counted during the write rather than by a second pass.
        """

    @abstractmethod
    def replace_partitions(
        self, rows: DataFrame, table: str, column: str, values: Collection[Partition]
    ) -> int:
        """Overwrite the given partitions with `rows`, leaving the others untouched.

        A listed partition with no matching rows is emptied. Returns the number of rows written.
        """

    @abstractmethod
    def drop_partitions(
        self, table: str, column: str, values: Collection[Partition]
    ) -> None:
        """Drop the given partitions from the table."""

    @abstractmethod
    def reclaim(self, table: str) -> None:
        """Delete the files that this run wrote for the table and has since replaced or dropped."""

    def publish_and_read(self, rows: DataFrame, table: str) -> DataFrame:
        """Publish the rows, then read them back from the table."""
        self.publish(rows, table)
        return self.read(table)

    def publish_in_turn(
        self, rows: DataFrame, table: str, column: str, values: Sequence[Partition]
    ) -> Iterator[int]:
        """Overwrite the table once per value of `column`, in order, with that value's rows.

        Yields the row count after each commit, so that the caller can process that version.
        """
        for value in values:
            yield self.publish(rows.where(col(column) == lit(value)), table)

    def attach(self, table: str, path: str, schema: StructType) -> None:
        """Create or replace the table from the Parquet data at `path`."""
        self.publish(self.spark.read.schema(schema).parquet(path), table)

    def create_if_missing(
        self,
        table: str,
        schema: StructType,
        partition_by: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Create an empty table if it doesn't already exist."""
        if not self.exists(table):
            merged_props = {**TABLE_PROPERTIES, **(properties or {})}
            self._create_empty(
                table,
                ddl.table_definition(schema, self.provider, partition_by, merged_props),
            )

    def append(self, rows: DataFrame, table: str) -> int:
        """Append rows, evolving the table schema as needed. Returns the number of rows written."""
        observed_df, observation = observe(self.widen(table, rows))
        observed_df.write.insertInto(self.qualified(table))
        return self._report_written(table, observation.get["count"])

    def widen(self, table: str, rows: DataFrame) -> DataFrame:
        """Evolve the table schema to fit `rows`, and return them aligned to it by column name.

        New columns are added at the end of the schema, and read as null in existing rows. Columns
        missing from `rows` are filled with null.
        """
        table_schema = self.read(table).schema
        table_cols = set(table_schema.names)
        input_cols = set(rows.columns)
        if new_fields := [
            field for field in rows.schema if field.name not in table_cols
        ]:
            self._add_columns(table, new_fields)
            table_schema = self.read(table).schema
        return rows.select(
            *[
                (
                    col(ddl.identifier(field.name))
                    if field.name in input_cols
                    else lit(None).cast(field.dataType).alias(field.name)
                )
                for field in table_schema
            ]
        )

    def merge(self, rows: DataFrame, table: str, rule: MergeRule) -> MergeCounts:
        """Insert, update and delete rows of a table by key. The merge is idempotent."""
        counts = self._merge(rows, table, rule)
        log.info("table=%s inserted=%d updated=%d deleted=%d", table, *astuple(counts))
        return counts

    @abstractmethod
    def _merge(self, rows: DataFrame, table: str, rule: MergeRule) -> MergeCounts:
        """Execute the merge."""

    @abstractmethod
    def _create_empty(self, table: str, definition: str) -> None:
        """Create an empty table, and its namespace if needed."""

    def _add_columns(self, table: str, fields: Sequence[StructField]) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({ddl.columns(fields)})"
        )

    @staticmethod
    def _report_written(table: str, count: int) -> int:
        log.info("table=%s rows_written=%d", table, count)
        return count


def split_name(table: str) -> tuple[str, str]:
    """Split a table identifier into its namespace and table name."""
    namespace, _, name = table.rpartition(".")
    if not namespace:
        raise ValueError(f"a table is named namespace.table, not {table!r}")
    return namespace, name
