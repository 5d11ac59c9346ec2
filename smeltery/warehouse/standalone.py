"""Persist table definitions across Spark sessions without a metastore."""

import json
from time import time_ns

from pyspark.sql import SparkSession

from smeltery.sources.folders import Folder
from smeltery.warehouse import ddl
from smeltery.warehouse.folder import FolderWarehouse


class StandaloneWarehouse(FolderWarehouse):
    """A `FolderWarehouse` for Spark's in-memory catalog, which is lost when the session ends.

    After each commit, the table's DDL is saved under ``<root>/_catalog/``. The next session
    replays the latest DDL, so each layer can run as a separate command.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        super().__init__(spark, root, prefix)
        root_dir = Folder(spark, root or spark.conf.get("spark.sql.warehouse.dir"))
        self._saved = root_dir.child("_catalog")
        for table in self._saved.names():
            if not self.exists(table):
                self._restore(table)

    def _restore(self, table: str) -> None:
        ddl_dir = self._saved.child(table)
        if commit_files := ddl_dir.names():
            self.home(table)
            for statement in json.loads(ddl_dir.read_text(commit_files[-1])):
                self.spark.sql(statement)

    def _after_commit(self, table: str) -> None:
        name = self.qualified(table)
        statements = [self.spark.sql(f"SHOW CREATE TABLE {name}").collect()[0][0]]
        for partition, path in self._partition_paths(table).items():
            statements.append(
                f"ALTER TABLE {name} ADD {partition} LOCATION {ddl.string_literal(path)}"
            )
        self._saved.child(table).write_text(
            f"{time_ns():020d}.json", json.dumps(statements)
        )
