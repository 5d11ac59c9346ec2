"""Streaming jobs over the register's change log.

Changes can be redelivered or arrive weeks late. These jobs set no watermark, since it would drop or
duplicate such changes. As a result, their state grows with the log and is stored on disk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from smeltery.datasets import MUNICIPIOS
from smeltery.operators.grouping import max_row_per_key
from smeltery.plans.register import (
    CHANGE_ORDER,
    is_delete,
    is_valid_change,
    get_valid_changes,
)
from smeltery.sources.inputs import read_input
from smeltery.streaming.backfill import backfill_rows
from smeltery.streaming.runs import StreamRun
from smeltery.warehouse import FolderWarehouse, MergeRule, Warehouse, scratch_warehouse

CHANGE_LOG = "silver.municipio_changes"
QUARANTINED_CHANGES = "quarantine.municipio_changes"
LATEST_CHANGES = "silver.municipios_last_change"
DAILY_CHANGES = "gold.changes_by_day"

_UPSERT_RULE = MergeRule("municipio_id", newer_by=CHANGE_ORDER)

# Compact a Parquet table once the ratio of appended rows to compacted rows reaches this value.
_COMPACTION_RATIO = 2


def start_change_log(changes: DataFrame, run: StreamRun) -> list[StreamingQuery]:
    """Deduplicate changes, append the cleaned valid ones to the log, and quarantine the rest."""
    valid_df = get_valid_changes(changes).select(*changes.columns)
    invalid_df = changes.where(~is_valid_change())
    return [
        run.append_to(CHANGE_LOG, valid_df.dropDuplicates(["change_id"])),
        run.append_to(QUARANTINED_CHANGES, invalid_df.dropDuplicates(["change_id"])),
    ]


def start_upserts(changes: DataFrame, run: StreamRun) -> list[StreamingQuery]:
    """Upsert the latest change per ID. Use `read_active_records` to read the non-deleted records.

    Deletes are kept as tombstones so that an older update can't restore the record. Write cost is
    proportional to batch size: table formats with row-level writes use a single merge, while plain
    Parquet tables get the batch's latest changes appended, which is safe to replay.
    """
    warehouse = run.warehouse
    upserts_df = get_valid_changes(changes).select(
        *MUNICIPIOS.columns,
        "region",
        "change_id",
        "changed_at",
        is_delete().alias("is_deleted")
    )
    warehouse.create_if_missing(LATEST_CHANGES, _compact_changes(upserts_df).schema)

    def upsert_batch(batch_df: DataFrame) -> None:
        if isinstance(warehouse, FolderWarehouse):
            _append_or_compact(warehouse, batch_df)
        else:
            warehouse.merge(_compact_changes(batch_df), LATEST_CHANGES, _UPSERT_RULE)

    return [run.update(LATEST_CHANGES, upserts_df, upsert_batch)]


def _compact_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per ID, with `is_settled` marking it as unique at write time."""
    latest_df = max_row_per_key(
        changes.drop("is_settled"), ["municipio_id"], CHANGE_ORDER
    )
    return latest_df.withColumn("is_settled", lit(True))


def _append_or_compact(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Append a batch, compacting at `_COMPACTION_RATIO` for a constant amortized cost per row."""
    existing_df = warehouse.read(LATEST_CHANGES)
    compacted_count, total_count = existing_df.agg(
        count_if("is_settled"), count("*")
    ).first()
    latest_df = _compact_changes(batch_df)
    if total_count - compacted_count >= _COMPACTION_RATIO * compacted_count:
        warehouse.publish(
            _compact_changes(latest_df.unionByName(existing_df)), LATEST_CHANGES
        )
    else:
        warehouse.append(latest_df.withColumn("is_settled", lit(False)), LATEST_CHANGES)


def read_active_records(warehouse: Warehouse) -> DataFrame:
    """Return the current record for each non-deleted ID, with the change that produced it."""
    stored_df = warehouse.read(LATEST_CHANGES)
    latest_df = (
        _compact_changes(stored_df)
        if isinstance(warehouse, FolderWarehouse)
        else stored_df
    )
    return latest_df.where(~col("is_deleted")).drop("is_deleted", "is_settled")


def start_daily_counts(changes: DataFrame, run: StreamRun) -> list[StreamingQuery]:
    """Count distinct valid changes per day and region, updating the counts as late data arrives."""
    op = col("op")
    is_late = col("published_at") - col("changed_at") > expr("INTERVAL 24 HOURS")
    counts_df = (
        get_valid_changes(changes)
        .select(
            "change_id",
            col("changed_at").cast("date").alias("change_date"),
            "region",
            op,
            is_late.alias("is_late"),
        )
        .dropDuplicates(["change_id"])
        .groupBy("change_date", "region")
        .agg(
            count_if(op == "I").alias("inserts"),
            count_if(op == "U").alias("updates"),
            count_if(op == "D").alias("deletes"),
            count_if("is_late").alias("late_changes"),
        )
    )
    return [run.publish_to(DAILY_CHANGES, counts_df)]


def stream_change_log(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the change log into a clean, typed table that holds each valid change exactly once."""
    warehouse = warehouse or scratch_warehouse(spark)
    changes = read_input(spark, data_dir, "municipio_changes")
    backfill_rows(changes, start_change_log, warehouse, state_key="change_id")
    return warehouse.read(CHANGE_LOG)


def stream_cdc_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the change log into a current-state table. Older changes never override newer ones."""
    warehouse = warehouse or scratch_warehouse(spark)
    changes = read_input(spark, data_dir, "municipio_changes")
    backfill_rows(changes, start_upserts, warehouse, state_key="municipio_id")
    return read_active_records(warehouse)


def stream_daily_change_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream change counts by day and region, including how many were published over a day late."""
    warehouse = warehouse or scratch_warehouse(spark)
    changes = read_input(spark, data_dir, "municipio_changes")
    backfill_rows(changes, start_daily_counts, warehouse, state_key="change_id")
    return warehouse.read(DAILY_CHANGES)
