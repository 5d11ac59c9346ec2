"""Tables in a catalog plugin, where the table format commits each change as one transaction."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from smeltery.sources.scratch import materialize, observe
from smeltery.warehouse import ddl
from smeltery.warehouse.base import TABLE_PROPERTIES, Partition, Warehouse, split_name
from smeltery.warehouse.merging import EFFECT, MergeCounts, MergeRule


class CatalogWarehouse(Warehouse):
    """A warehouse for a catalog whose table format (`provider`) commits writes atomically."""

    def publish(
        self,
        rows: DataFrame,
        table: str,
        partition_by: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> int:
        self._create_namespace(table)
        observed_df, observation = observe(rows)
        writer = observed_df.writeTo(self.qualified(table)).using(self.provider)
        for prop in {
            **TABLE_PROPERTIES,
            **self.properties(table),
            **(properties or {}),
        }.items():
            writer = writer.tableProperty(*prop)
        if partition_by:
            writer = writer.partitionedBy(col(partition_by))
        writer.createOrReplace()
        return self._report_written(table, observation.get["count"])

    def replace_partitions(
        self, rows: DataFrame, table: str, column: str, values: Collection[Partition]
    ) -> int:
        observed_df, observation = observe(rows)
        observed_df.writeTo(self.qualified(table)).overwrite(col(column).isin(*values))
        return self._report_written(table, observation.get["count"])

    def drop_partitions(
        self, table: str, column: str, values: Collection[Partition]
    ) -> None:
        for value in values:
            self.spark.sql(
                f"DELETE FROM {self.qualified(table)} WHERE {ddl.equals(column, value)}"
            )

    def reclaim(self, table: str) -> None:
        """No-op: the table format handles snapshot expiration."""

    def _merge(self, rows: DataFrame, table: str, rule: MergeRule) -> MergeCounts:
        """Run ``MERGE INTO`` with only the changed rows, to avoid rewriting unaffected files."""
        name = self.qualified(table)
        key = ddl.identifier(rule.key)
        changed_df = rule.pair(self.read(table), rows, "right").where(isnotnull(EFFECT))
        staged = materialize(
            changed_df.select("new.*", EFFECT), **MergeCounts.aggregates()
        )
        try:
            if staged.count:
                (
                    staged.rows.alias("incoming")
                    .mergeInto(name, expr(f"{name}.{key} = incoming.{key}"))
                    .whenMatched(rule.removes())
                    .delete()
                    .whenMatched()
                    .updateAll()
                    .whenNotMatched()
                    .insertAll()
                    .merge()
                )
        finally:
            staged.folder.remove()
        return MergeCounts(**staged.figures)

    def _create_empty(self, table: str, definition: str) -> None:
        self._create_namespace(table)
        self.spark.sql(f"CREATE TABLE {self.qualified(table)} {definition}")

    def _create_namespace(self, table: str) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.qualified(split_name(table)[0])}"
        )
