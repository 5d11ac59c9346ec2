"""Catalog tables with safe overwrites: a failed write leaves the previous table intact.

Jobs refer to tables as ``namespace.table`` and access them through a `Warehouse`:

* `CatalogWarehouse` supports catalogs with a transactional table format, such as Iceberg.
* `FolderWarehouse` supports Spark's session catalog, where an overwrite deletes the old rows before
  it writes the new ones. It writes Parquet to a new folder and then updates the table location.
* `StandaloneWarehouse` does the same for a session that has no metastore.
"""

from uuid import uuid4

from pyspark.sql import SparkSession

from smeltery.sources.folders import Folder
from smeltery.sources.scratch import scratch_folder
from smeltery.warehouse.base import Warehouse
from smeltery.warehouse.catalog import CatalogWarehouse
from smeltery.warehouse.folder import SESSION_CATALOG, FolderWarehouse
from smeltery.warehouse.merging import MergeCounts, MergeRule
from smeltery.warehouse.standalone import StandaloneWarehouse
from smeltery.warehouse.versions import VersionedTable

__all__ = [
    "CatalogWarehouse",
    "FolderWarehouse",
    "MergeCounts",
    "MergeRule",
    "StandaloneWarehouse",
    "VersionedTable",
    "Warehouse",
    "open_warehouse",
    "scratch_warehouse",
]


def open_warehouse(
    spark: SparkSession,
    catalog: str | None = None,
    root: str | None = None,
    provider: str = "iceberg",
) -> Warehouse:
    """Return the warehouse for a catalog, defaulting to the session's current catalog.

    `root` applies to Spark's built-in session catalog, and `provider` to catalog plugins.
    """
    catalog = catalog or spark.catalog.currentCatalog()
    catalog_impl = spark.conf.get(f"spark.sql.catalog.{catalog}", "builtin")
    if catalog != SESSION_CATALOG or catalog_impl != "builtin":
        return CatalogWarehouse(spark, catalog, provider)
    root = root and Folder(spark, root).absolute_path()
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        return StandaloneWarehouse(spark, root)
    return FolderWarehouse(spark, root)


def scratch_warehouse(spark: SparkSession) -> FolderWarehouse:
    """Create an empty warehouse in scratch space, isolated from existing tables."""
    root = scratch_folder(spark, "warehouse").absolute_path()
    return FolderWarehouse(spark, root, prefix=f"run_{uuid4().hex[:12]}_")
