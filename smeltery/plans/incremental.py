"""Incremental refreshes whose cost scales with the changed loads rather than the whole archive.

Bronze, silver and gold's partial counts are partitioned by load. Gold is the sum of those counts,
so unchanged loads are never cleaned or counted again. A ledger table stores the bronze and silver
fingerprints of each load as of the last time it was processed.
"""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltery.datasets import MUNICIPIOS, Dataset
from smeltery.operators.grouping import summarize
from smeltery.plans.layers import gold_order, to_bronze, to_silver
from smeltery.plans.refresh import read_gold
from smeltery.plans.stamps import fingerprint_loads
from smeltery.reporting import create_report_df
from smeltery.sources.inputs import read_input
from smeltery.warehouse import Warehouse, scratch_warehouse

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "ingestion_date"
_LEDGER_SCHEMA = "ingestion_date date, bronze_stamp string, silver_stamp string"


def partitioned_table_name(table: str) -> str:
    """Return the name of the table's counterpart that is partitioned by ingestion date."""
    return f"{table}_by_load"


def write_bronze_load(
    warehouse: Warehouse, dataset: Dataset, raw: DataFrame, load_date: date
) -> int:
    """Overwrite the bronze partition for `load_date` with a new or corrected raw load.

    Other partitions are left untouched. Returns the number of rows written.
    """
    bronze = to_bronze(raw, dataset, load_date)
    _ensure_partitioned_by_load(warehouse, dataset.bronze_table, bronze)
    return warehouse.replace_partitions(
        bronze, dataset.bronze_table, _PARTITION_COLUMN, [load_date]
    )


def catch_up(
    warehouse: Warehouse,
    dataset: Dataset,
    redo: Collection[date] = (),
    bronze: DataFrame | None = None,
) -> list[date]:
    """Incrementally refresh silver and gold from `bronze` (default: the dataset's bronze table).

    A load is processed if it is new, has grown or was corrected, or if another job has overwritten
    it in silver. Loads removed from bronze still count towards gold unless listed in `redo`.

    The ledger is written last and every step is idempotent, so a run that fails at any point can
    be retried. Returns the processed load dates.
    """
    bronze = warehouse.read(dataset.bronze_table) if bronze is None else bronze
    silver = to_silver(bronze, dataset)
    ledger_table = f"{dataset.gold_table}_ledger"
    _ensure_partitioned_by_load(warehouse, dataset.silver_table, silver)
    ledger_rows = (
        warehouse.read(ledger_table).collect() if warehouse.exists(ledger_table) else []
    )
    ledger_fingerprints = {
        day: tuple(fingerprints) for day, *fingerprints in ledger_rows
    }

    bronze_fingerprints, silver_fingerprints = fingerprint_loads(
        bronze
    ), fingerprint_loads(warehouse.read(dataset.silver_table))
    changed_dates = {
        day
        for day, fingerprint in bronze_fingerprints.items()
        if ledger_fingerprints.get(day) != (fingerprint, silver_fingerprints.get(day))
    }
    if pending_dates := sorted(changed_dates.union(redo)):
        warehouse.replace_partitions(
            _filter_by_load_dates(silver, pending_dates),
            dataset.silver_table,
            _PARTITION_COLUMN,
            pending_dates,
        )
        silver_fingerprints = fingerprint_loads(warehouse.read(dataset.silver_table))

    counted_fingerprints = {
        day: fingerprint for day, (_, fingerprint) in ledger_fingerprints.items()
    }
    stale_dates = {
        day
        for day in counted_fingerprints | silver_fingerprints
        if counted_fingerprints.get(day) != silver_fingerprints.get(day)
    }
    _recompute_gold_counts(warehouse, dataset, sorted(stale_dates.union(pending_dates)))
    ledger_entries = [
        (day, bronze_fingerprints.get(day), silver_fingerprints.get(day))
        for day in bronze_fingerprints | silver_fingerprints
    ]
    warehouse.publish(
        create_report_df(warehouse.spark, ledger_entries, _LEDGER_SCHEMA).coalesce(1),
        ledger_table,
    )
    log.info(
        "dataset=%s loads_taken=%d loads_offered=%d",
        dataset.name,
        len(pending_dates),
        len(bronze_fingerprints),
    )
    return pending_dates


def _ensure_partitioned_by_load(
    warehouse: Warehouse, table: str, template_df: DataFrame
) -> None:
    """Ensure the table exists and is partitioned by load date, rewriting it once if necessary."""
    warehouse.create_if_missing(table, template_df.schema, _PARTITION_COLUMN)
    if warehouse.partition_column(table) != _PARTITION_COLUMN:
        warehouse.publish(warehouse.read(table), table, _PARTITION_COLUMN)


def _filter_by_load_dates(df: DataFrame, load_dates: list[date]) -> DataFrame:
    return df.where(col(_PARTITION_COLUMN).isin(load_dates))


def _recompute_gold_counts(
    warehouse: Warehouse, dataset: Dataset, load_dates: list[date]
) -> None:
    """Recompute the counts for the given silver loads, then roll up all per-load counts into gold."""
    silver = warehouse.read(dataset.silver_table)
    counts_table = partitioned_table_name(dataset.gold_table)
    group_keys = [*dataset.summary_keys, _PARTITION_COLUMN]
    counts = summarize(
        _filter_by_load_dates(silver, load_dates), group_keys, dataset.count_column
    )
    warehouse.create_if_missing(counts_table, counts.schema, _PARTITION_COLUMN)
    if load_dates:
        warehouse.replace_partitions(
            counts, counts_table, _PARTITION_COLUMN, load_dates
        )
    totals = (
        warehouse.read(counts_table)
        .groupBy(*dataset.summary_keys)
        .agg(
            F.sum(dataset.count_column).alias(dataset.count_column),
            F.max(_PARTITION_COLUMN).alias("reference_ingestion_date"),
        )
    )
    warehouse.publish(
        totals.sortWithinPartitions(gold_order(dataset)), dataset.gold_table
    )


def refresh_new_loads(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh gold from the archive, processing only new or changed loads."""
    warehouse = warehouse or scratch_warehouse(spark)
    catch_up(
        warehouse, MUNICIPIOS, bronze=read_input(spark, data_dir, "municipios_loads")
    )
    return read_gold(warehouse, MUNICIPIOS)
