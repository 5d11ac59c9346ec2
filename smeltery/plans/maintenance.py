"""Table maintenance for stored loads: reloads, rollbacks, retention and small-file compaction."""

import logging
import math
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    pmod,
    spark_partition_id,
)

from smeltery import settings
from smeltery.datasets import MUNICIPIOS, Dataset
from smeltery.functions.casts import iso_date
from smeltery.operators.cleaning import UNKNOWN
from smeltery.plans.layers import to_bronze, to_silver
from smeltery.plans.register import LoadCalendar, silver_rows
from smeltery.reporting import create_report_df
from smeltery.sources.inputs import read_input
from smeltery.warehouse import (
    FolderWarehouse,
    VersionedTable,
    Warehouse,
    scratch_warehouse,
)

log = logging.getLogger(__name__)

SILVER_HISTORY = "silver.municipios_history"

# Spark sorts a task's rows by partition before writing, unless the task may keep more files open
# than it has partitions. Allowing two writers lets a task that holds one load skip the sort.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 2}


def migrate_to_places_schema(warehouse: Warehouse, table: str) -> int:
    """Migrate a raw table in place to a schema of typed ids, place names and regions.

    Data and schema change in a single commit. Returns the number of rows written.
    """
    silver = silver_rows(warehouse.read(table))
    places = silver.select(
        "municipio_id", col("municipio_name").alias("place_name"), "region"
    )
    return warehouse.publish(places, table)


def reload_date(
    warehouse: Warehouse,
    table: str,
    corrected_df: DataFrame,
    load_date: date,
    dataset: Dataset = MUNICIPIOS,
) -> int:
    """Overwrite one partition of a date-partitioned silver table with a corrected load.

    Other partitions are neither read nor rewritten. Returns the number of rows written.
    """
    silver = to_silver(to_bronze(corrected_df, dataset, load_date), dataset)
    return warehouse.replace_partitions(silver, table, "ingestion_date", [load_date])


def describe_versions(table: VersionedTable) -> DataFrame:
    """Count the rows in each version of a silver table whose versions are labelled by load date."""
    versions_df = create_report_df(
        table.warehouse.spark,
        [
            (version.number, version.operation, version.label)
            for version in table.versions
        ],
        "version_no int, operation string, ingestion_date string",
    ).withColumn("ingestion_date", iso_date(col("ingestion_date")))
    # Add a null-region row per version so that empty versions still appear in the result.
    sentinel_df = versions_df.select(
        "version_no", lit(None).cast("string").alias("region")
    )
    snapshots = [
        table.read(version.number).select(lit(version.number), "region")
        for version in table.versions
    ]
    counts = (
        reduce(DataFrame.union, snapshots, sentinel_df)
        .groupBy("version_no")
        .agg(
            count("region").alias("row_count"),
            count_if(col("region") == UNKNOWN).alias("unknown_region_rows"),
        )
    )
    return versions_df.join(counts, "version_no")


@dataclass(frozen=True)
class _LoadSize:
    rows: int = 0
    files: int = 0
    bytes: int = 0


def expire_loads(warehouse: Warehouse, table: str, retention_days: int) -> list[date]:
    """Drop the loads that are more than `retention_days` older than the table's latest load.

    The table must be partitioned by date. Returns the dates that were dropped.
    """
    load_dates = LoadCalendar.of(warehouse.read(table)).dates
    expired_dates = [
        load_date
        for load_date in load_dates
        if load_dates[-1] - load_date > timedelta(days=retention_days)
    ]
    warehouse.drop_partitions(table, "ingestion_date", expired_dates)
    warehouse.reclaim(table)
    return expired_dates


def maintain_archive(
    warehouse: FolderWarehouse,
    table: str,
    retention_days: int = 90,
    target_file_bytes: int = 256 << 20,
) -> DataFrame:
    """Expire old loads from a date-partitioned table, and compact small files in the rest.

    A retained load is compacted only if that at least halves its file count. The new files are
    swapped in atomically, so a failure at any point neither loses nor duplicates rows.

    Returns each load's outcome, with its row and file counts before and after.
    """
    sizes_before = _collect_load_sizes(warehouse.read(table))
    expired_dates = expire_loads(warehouse, table, retention_days)
    target_file_counts = {
        load_date: math.ceil(size.bytes / target_file_bytes)
        for load_date, size in sizes_before.items()
    }
    loads_to_compact = {
        load_date: file_count
        for load_date, file_count in target_file_counts.items()
        if load_date not in expired_dates
        and sizes_before[load_date].files >= 2 * file_count
    }
    if loads_to_compact:
        compacted_df = _repartition_for_compaction(
            warehouse.read(table), loads_to_compact
        )
        with settings.configured(warehouse.spark, _CONCURRENT_WRITER_CONF):
            warehouse.replace_partitions(
                compacted_df, table, "ingestion_date", list(loads_to_compact)
            )
        warehouse.reclaim(table)

    sizes_after = _collect_load_sizes(warehouse.read(table))
    report_rows = []
    for load_date, before in sorted(sizes_before.items()):
        after = sizes_after.get(load_date, _LoadSize())
        outcome = "expired" if load_date in expired_dates else "kept"
        log.info(
            "load=%s %s files_before=%d files_after=%d",
            load_date,
            outcome,
            before.files,
            after.files,
        )
        report_rows.append(
            (load_date, outcome, before.rows, after.rows, before.files, after.files)
        )
    schema = (
        "ingestion_date date, outcome string, rows_before bigint, rows_after bigint, "
        "files_before bigint, files_after bigint"
    )
    return create_report_df(warehouse.spark, report_rows, schema)


def _collect_load_sizes(archive: DataFrame) -> dict[date, _LoadSize]:
    sizes_df = (
        archive.select("ingestion_date", "_metadata.file_path", "_metadata.file_size")
        .groupBy("ingestion_date", "file_path", "file_size")
        .count()
        .groupBy("ingestion_date")
        .agg(F.sum("count"), count("*"), F.sum("file_size"))
    )
    return {load_date: _LoadSize(*size) for load_date, *size in sizes_df.collect()}


def _repartition_for_compaction(
    archive: DataFrame, target_file_counts: dict[date, int]
) -> DataFrame:
    """Repartition the given loads so that each task writes one file for a single load."""
    map_entries, num_partitions = [], 0
    for load_date, file_count in target_file_counts.items():
        map_entries.append(
            f"DATE'{load_date}', named_struct('first', {num_partitions}, 'files', {file_count})"
        )
        num_partitions += file_count
    partition_range = expr(f"map({', '.join(map_entries)})")[col("ingestion_date")]
    partition_offset = pmod(
        F.hash(*archive.columns, spark_partition_id()), partition_range["files"]
    )
    return (
        archive.where(col("ingestion_date").isin(*target_file_counts))
        .withColumn("_task", partition_range["first"] + partition_offset)
        .repartitionById(num_partitions, "_task")
        .drop("_task")
    )


def reload_one_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the silver history partitioned by date, reload the latest date, and return a summary."""
    warehouse = warehouse or scratch_warehouse(spark)
    loads = read_input(spark, data_dir, "municipios_loads")
    warehouse.publish(silver_rows(loads), SILVER_HISTORY, partition_by="ingestion_date")
    if load_dates := LoadCalendar.of(loads).dates:
        corrected_df = read_input(spark, data_dir, "municipios_raw")
        reload_date(warehouse, SILVER_HISTORY, corrected_df, load_dates[-1])
    return (
        warehouse.read(SILVER_HISTORY)
        .groupBy("ingestion_date", "region")
        .agg(
            count("*").alias("row_count"),
            count_distinct("municipio_id").alias("distinct_ids"),
        )
    )


def rollback_load(
    spark: SparkSession, data_dir: str, warehouse: FolderWarehouse | None = None
) -> DataFrame:
    """Commit each load as a version of silver, roll back the last, and describe all versions."""
    table = VersionedTable(
        warehouse or scratch_warehouse(spark), MUNICIPIOS.silver_table
    )
    loads = read_input(spark, data_dir, "municipios_loads")
    table.commit_each(
        silver_rows(loads), "ingestion_date", LoadCalendar.of(loads).dates
    )
    if len(table.versions) >= 2:
        table.roll_back_to(len(table.versions) - 1)
    return describe_versions(table)
