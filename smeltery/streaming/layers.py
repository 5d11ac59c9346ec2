"""Streaming bronze, silver and gold jobs that apply the same rules as a full refresh."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.streaming import StreamingQuery

from smeltery import settings
from smeltery.datasets import MUNICIPIOS, Dataset
from smeltery.operators.cleaning import add_ingestion_date, trim_columns
from smeltery.plans.incremental import catch_up, write_bronze_load
from smeltery.plans.layers import to_bronze, to_gold, to_silver
from smeltery.plans.refresh import read_gold
from smeltery.plans.register import DELIVERY_DATE
from smeltery.sources.inputs import read_input
from smeltery.streaming.backfill import backfill_feed, backfill_rows
from smeltery.streaming.runs import StreamRun, await_queries
from smeltery.warehouse import Warehouse, scratch_warehouse

# Number of salt buckets per file, used when the manifest is too large to broadcast.
_SALT_BUCKETS = 32


def start_bronze(
    records: DataFrame,
    run: StreamRun,
    manifest: DataFrame | None = None,
    dataset: Dataset = MUNICIPIOS,
    run_date: date | None = None,
) -> list[StreamingQuery]:
    """Append a stream of raw records to bronze, each with its source `file_id`.

    The ingestion date is the file's delivery date in the manifest, falling back to the run date.
    """
    trimmed_df = trim_columns(
        records.select("file_id", *dataset.columns), dataset.columns
    )
    bronze = add_ingestion_date(trimmed_df, run_date)
    if manifest is not None:
        deliveries = manifest.select(
            "file_id", col("delivered_at").cast("date").alias("day")
        )
        joined_df = _join_deliveries(bronze, deliveries)
        ingestion_date = coalesce("day", "ingestion_date").alias("ingestion_date")
        bronze = joined_df.select(*trimmed_df.columns, ingestion_date)
    return [run.append_to(dataset.bronze_table, bronze)]


def _join_deliveries(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    if deliveries.count() <= settings.broadcast_rows(records.sparkSession):
        return records.join(broadcast(deliveries), "file_id", "left")
    # File sizes aren't known in advance, so salt every join key to avoid skew.
    salt = pmod(F.hash(*records.columns, spark_partition_id()), lit(_SALT_BUCKETS))
    replicated_df = deliveries.withColumn(
        "salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    return records.withColumn("salt", salt).join(
        replicated_df.hint("merge"), ["file_id", "salt"], "left"
    )


def start_silver_and_gold(
    bronze: DataFrame, run: StreamRun, dataset: Dataset = MUNICIPIOS
) -> list[StreamingQuery]:
    """Append a stream of bronze rows to silver, and keep the gold aggregates up to date.

    Gold aggregates the rows committed to silver, so bronze is read and cleaned only once. It keeps
    one state row per key and has no watermark, so late rows are always counted.
    """
    silver_query = run.append_to(dataset.silver_table, to_silver(bronze, dataset))
    silver_df = run.follow(dataset.silver_table, silver_query)
    return [
        silver_query,
        run.publish_to(dataset.gold_table, to_gold(silver_df, dataset)),
    ]


def stream_load(
    records: DataFrame, run: StreamRun, dataset: Dataset, load_date: date
) -> None:
    """Ingest the available raw records as the load for `load_date`, and run it through all layers.

    Each batch is written exactly once to a staging (inbox) table owned by this stream. The load is
    then written to the layers as a whole, so refreshes, corrections and the quality gate can still
    use them. A rerun adds newly arrived files to the load for the date it is given.
    """
    warehouse = run.warehouse
    inbox_table = f"{dataset.bronze_table}_inbox"
    await_queries(
        [
            replace(run, interval=None).append_to(
                inbox_table, to_bronze(records, dataset, load_date)
            )
        ]
    )
    write_bronze_load(
        warehouse,
        dataset,
        warehouse.read(inbox_table).where(col("ingestion_date") == load_date),
        load_date,
    )
    catch_up(warehouse, dataset)


def stream_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DELIVERY_DATE,
) -> DataFrame:
    """Stream the latest delivery's files into bronze as they arrive, each exactly once."""
    warehouse = warehouse or scratch_warehouse(spark)
    manifest = read_input(spark, data_dir, "feed_files")
    job = partial(start_bronze, manifest=manifest, run_date=run_date)
    backfill_feed(
        read_input(spark, data_dir, "feed_lines"), MUNICIPIOS.columns, job, warehouse
    )
    return warehouse.read(MUNICIPIOS.bronze_table)


def stream_layers_to_gold(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the archived loads through silver, and return the resulting gold table."""
    warehouse = warehouse or scratch_warehouse(spark)
    bronze = read_input(spark, data_dir, "municipios_loads")
    backfill_rows(bronze, start_silver_and_gold, warehouse, state_key="state")
    return read_gold(warehouse, MUNICIPIOS)
