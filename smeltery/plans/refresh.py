"""Full refreshes: each layer reads the committed upstream table and overwrites its own."""

import logging
from collections.abc import Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce
from time import perf_counter

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from smeltery.datasets import DISTRITOS, MUNICIPIOS, Dataset
from smeltery.plans.layers import gold_order, to_bronze, to_gold, to_silver
from smeltery.plans.register import DELIVERY_DATE
from smeltery.reporting import create_report_df
from smeltery.sources.feeds import Feed, land_lines
from smeltery.sources.inputs import input_path, read_input
from smeltery.sources.scratch import observe
from smeltery.warehouse import (
    FolderWarehouse,
    VersionedTable,
    Warehouse,
    scratch_warehouse,
)

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class LayerRun:
    """The result of refreshing one layer. `status` is succeeded, failed or skipped.

    `data_date` is the latest ingestion date among the rows written. Like the row count, it is
    collected during the write.
    """

    dataset: str
    layer: str
    source: str | None
    target: str
    status: str
    rows_written: int | None = None
    seconds: float = 0.0
    error: Exception | None = None
    data_date: date | None = None


def refresh(
    warehouse: Warehouse,
    dataset: Dataset,
    layers: Collection[str] = LAYERS,
    run_date: date | None = None,
) -> list[LayerRun]:
    """Overwrite the tables of the selected layers, in order from bronze to gold.

    Each layer commits independently. If one fails, its table and those downstream are unchanged
    and its error is raised; refresh the remaining layers to resume. Only bronze uses `run_date`,
    so downstream layers carry the ingestion date rather than their own run date.

    The previous table versions are retained, so `rollback_last_refresh` can restore them.
    """
    runs = _try_refresh(warehouse, dataset, layers, run_date)
    for run in runs:
        if run.error:
            raise run.error
    return runs


def rollback_last_refresh(warehouse: FolderWarehouse, dataset: Dataset) -> list[str]:
    """Restore the tables overwritten by the latest refresh and return their names.

    Each call rolls back one more refresh. No rows are read or copied, and an interrupted rollback
    is completed by the next call. Raises LookupError if there is no refresh to roll back.
    """
    tables = [
        VersionedTable(warehouse, _source_and_target(dataset, layer)[1])
        for layer in LAYERS
    ]
    runs = {table: table.runs() for table in tables}
    latest_run_id = max(
        (run_id for run_ids in runs.values() for run_id in run_ids), default=None
    )
    if latest_run_id is None:
        raise LookupError(f"dataset {dataset.name} has no refresh to undo")
    affected_tables = [table for table in tables if latest_run_id in runs[table]]
    for table in affected_tables:
        table.undo(latest_run_id)
    return [table.table for table in affected_tables]


def refresh_datasets(
    warehouse: Warehouse,
    datasets: Iterable[Dataset],
    layers: Collection[str] = LAYERS,
    run_date: date | None = None,
    max_workers: int = 4,
) -> list[LayerRun]:
    """Refresh up to `max_workers` datasets concurrently, so a slow one doesn't block the others.

    A failure is logged and returned rather than raised, and stops only its own dataset.
    """

    @inheritable_thread_target(warehouse.spark)
    def refresh_dataset(dataset: Dataset) -> list[LayerRun]:
        return _try_refresh(warehouse, dataset, layers, run_date)

    with ThreadPoolExecutor(max_workers) as pool:
        return [run for runs in pool.map(refresh_dataset, datasets) for run in runs]


def runs_to_df(spark: SparkSession, runs: Sequence[LayerRun]) -> DataFrame:
    """Return the audit trail of a refresh as a DataFrame with one row per dataset and layer."""
    rows = [
        (
            run.dataset,
            run.layer,
            run.source,
            run.target,
            run.status,
            run.rows_written,
            run.seconds,
        )
        for run in runs
    ]
    schema = (
        "dataset string, layer string, source string, target string, status string, "
        "rows_written bigint, seconds double"
    )
    return create_report_df(spark, rows, schema)


def _try_refresh(
    warehouse: Warehouse,
    dataset: Dataset,
    layers: Collection[str],
    run_date: date | None,
) -> list[LayerRun]:
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(
            f"unknown layers {sorted(unknown_layers)}; choose from {LAYERS}"
        )
    runs: list[LayerRun] = []
    started_at = datetime.now(UTC).isoformat(timespec="microseconds")
    for layer in (name for name in LAYERS if name in layers):
        step = (dataset.name, layer, *_source_and_target(dataset, layer))
        start = perf_counter()
        if any(run.error for run in runs):
            run = LayerRun(*step, "skipped")
        else:
            try:
                layer_df, metrics = observe(
                    _build_layer(warehouse, dataset, layer, run_date),
                    day=_data_date(layer),
                )
                row_count = _replace_table(warehouse, layer_df, step[-1], started_at)
                seconds = perf_counter() - start
                run = LayerRun(
                    *step, "succeeded", row_count, seconds, data_date=metrics.get["day"]
                )
            except Exception as error:
                run = LayerRun(*step, "failed", None, perf_counter() - start, error)
        _log_layer_run(run)
        runs.append(run)
    return runs


def _source_and_target(dataset: Dataset, layer: str) -> tuple[str | None, str]:
    return {
        "bronze": (dataset.feed and dataset.feed.path, dataset.bronze_table),
        "silver": (dataset.bronze_table, dataset.silver_table),
        "gold": (dataset.silver_table, dataset.gold_table),
    }[layer]


def _build_layer(
    warehouse: Warehouse, dataset: Dataset, layer: str, run_date: date | None
) -> DataFrame:
    if layer == "gold":
        return build_gold(warehouse, dataset)
    if layer == "silver":
        return to_silver(warehouse.read(dataset.bronze_table), dataset)
    if dataset.feed is None:
        raise ValueError(f"dataset {dataset.name} has no feed to load")
    return to_bronze(
        dataset.feed.read(warehouse.spark, dataset.columns), dataset, run_date
    )


def _data_date(layer: str) -> Column:
    return F.max("reference_ingestion_date" if layer == "gold" else "ingestion_date")


def build_gold(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Aggregate the current silver table into gold rows, sorted within partitions for writing."""
    # A scan only preserves order within a file, so a global sort would be wasted.
    gold_df = to_gold(warehouse.read(dataset.silver_table), dataset)
    return gold_df.sortWithinPartitions(gold_order(dataset))


def _replace_table(warehouse: Warehouse, df: DataFrame, table: str, run_id: str) -> int:
    """Overwrite a table, retaining its previous version. Table formats do this natively."""
    if isinstance(warehouse, FolderWarehouse):
        return (
            VersionedTable(warehouse, table)
            .commit(df, f"refresh of {run_id}", run_id)
            .rows_written
        )
    return warehouse.publish(df, table)


def _log_layer_run(run: LayerRun) -> None:
    message = (
        f"dataset={run.dataset} layer={run.layer} source={run.source} target={run.target} "
        f"status={run.status} rows_written={run.rows_written} seconds={run.seconds:.2f}"
    )
    log.log(
        logging.ERROR if run.error else logging.INFO, "%s", message, exc_info=run.error
    )


def describe_layers(
    warehouse: Warehouse, dataset: Dataset, layers: Collection[str] = LAYERS
) -> DataFrame:
    """Return each layer's `row_count`, latest ingestion date (`data_date`) and `total`.

    `total` is the number of underlying records: in gold, the sum of the count column.
    Resume an interrupted refresh at the layer whose date lags behind its upstream layer's.
    """

    def describe_layer(layer: str) -> DataFrame:
        record_count = col(dataset.count_column) if layer == "gold" else lit(1)
        return warehouse.read(_source_and_target(dataset, layer)[1]).agg(
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            _data_date(layer).alias("data_date"),
            zeroifnull(F.sum(record_count)).alias("total"),
        )

    return reduce(DataFrame.union, map(describe_layer, layers))


def read_gold(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Read the gold table sorted by descending count. A scan alone doesn't guarantee order."""
    return warehouse.read(dataset.gold_table).orderBy(gold_order(dataset))


def landed_municipios(spark: SparkSession, data_dir: str) -> Dataset:
    """Land the latest delivery as files and return the municipalities dataset that reads them."""
    return MUNICIPIOS.fed_by(land_lines(read_input(spark, data_dir, "feed_lines")))


def input_table_as_feed(data_dir: str, name: str) -> Feed:
    """Return a feed over an input table whose records are already split into fields."""
    return Feed(input_path(data_dir, name), format="parquet")


def use_archive_as_bronze(warehouse: Warehouse, data_dir: str) -> None:
    """Register the archived loads as the municipalities' bronze table."""
    schema = read_input(warehouse.spark, data_dir, "municipios_loads").schema
    warehouse.attach(
        MUNICIPIOS.bronze_table, input_path(data_dir, "municipios_loads"), schema
    )


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DELIVERY_DATE,
) -> DataFrame:
    """Load the latest delivery into bronze, trimming values and adding the ingestion date."""
    warehouse = warehouse or scratch_warehouse(spark)
    refresh(warehouse, landed_municipios(spark, data_dir), ["bronze"], run_date)
    return warehouse.read(MUNICIPIOS.bronze_table)


def silver_clean(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build silver from the archived loads: cast ids, standardize text and derive the region."""
    warehouse = warehouse or scratch_warehouse(spark)
    use_archive_as_bronze(warehouse, data_dir)
    refresh(warehouse, MUNICIPIOS, ["silver"])
    return warehouse.read(MUNICIPIOS.silver_table)


def gold_by_state(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build gold from the archived loads: row count and latest ingestion date per state."""
    warehouse = warehouse or scratch_warehouse(spark)
    use_archive_as_bronze(warehouse, data_dir)
    refresh(warehouse, MUNICIPIOS, ["silver", "gold"])
    return read_gold(warehouse, MUNICIPIOS)


def refresh_feed_to_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DELIVERY_DATE,
) -> DataFrame:
    """Refresh all three layers from the latest delivery and return the per-state gold table."""
    warehouse = warehouse or scratch_warehouse(spark)
    refresh(warehouse, landed_municipios(spark, data_dir), run_date=run_date)
    return read_gold(warehouse, MUNICIPIOS)


def districts_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DELIVERY_DATE,
) -> DataFrame:
    """Refresh all three layers of the districts dataset and return its silver table."""
    warehouse = warehouse or scratch_warehouse(spark)
    refresh(
        warehouse,
        DISTRITOS.fed_by(input_table_as_feed(data_dir, "distritos_raw")),
        run_date=run_date,
    )
    return warehouse.read(DISTRITOS.silver_table)
