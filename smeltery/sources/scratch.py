"""Shared scratch space that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from smeltery import settings
from smeltery.sources.folders import Folder, OwnFolder

_RUN_FOLDER_KEY = "spark.smeltery.runFolder"


def scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """A new folder under the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return Folder(
        spark, spark.conf.get(_RUN_FOLDER_KEY, None) or _shared_folder(spark)
    ).fresh(prefix)


@contextmanager
def scratch_cleanup(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created inside the `with` block.

    A job's result may still read from them, so consume or publish it before the block ends.
    """
    folder = scratch_folder(spark, "run")
    try:
        with settings.configured(spark, {_RUN_FOLDER_KEY: folder.path}):
            yield
    finally:
        folder.remove()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="smeltery-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, preserving partitions and the order within them."""
    _shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disk during the `with` block to avoid recomputation.

    Like shuffle files, the blocks use no memory and are recomputed if an executor is lost. A
    DataFrame that the caller has already cached is left unchanged.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    # Spark already compresses the blocks, so columnar compression costs more than it saves.
    cache_conf = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    with settings.configured(rows.sparkSession, cache_conf):
        try:
            yield rows.persist(StorageLevel.DISK_ONLY)
        finally:
            rows.unpersist()


@dataclass(frozen=True)
class MaterializedResult:
    """An intermediate result in scratch space, with the metrics collected during the write."""

    rows: DataFrame
    count: int
    figures: dict
    folder: OwnFolder


def materialize(rows: DataFrame, **metrics: Column) -> MaterializedResult:
    """Write `rows` to scratch space, so that later steps read them instead of recomputing them.

    The row count and any aggregates in `metrics` are collected in the same pass.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "step")
    metric_values = write_parquet(rows, folder, **metrics)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    return MaterializedResult(
        materialized_df, metric_values.pop("count"), metric_values, folder
    )


def write_parquet(
    rows: DataFrame,
    folder: OwnFolder,
    partition_by: str | None = None,
    **metrics: Column
) -> dict:
    """Write `rows` to a new folder, deleting it on failure. Returns the ``count`` and `metrics`."""
    observed_df, observation = observe(rows, **metrics)
    with folder.removed_on_failure():
        observed_df.write.parquet(folder.path, partitionBy=partition_by)
    return observation.get


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation of the row ``count`` and `metrics` to a DataFrame before writing it.

    Call this after the last shuffle or sort: only the final stage counts each row exactly once,
    regardless of sampling or retries.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, F.count("*").alias("count"), *metric_exprs),
        observation,
    )
