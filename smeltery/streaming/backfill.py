"""Backfill a streaming job's tables by replaying stored rows through a landing folder.

The rows land in batches, and the job runs twice to mimic a schedule: first over all but the last
batch, then again from its checkpoint once the last batch has landed.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    concat_ws,
    lit,
    monotonically_increasing_id,
    pmod,
)
from pyspark.sql.streaming import StreamingQuery

from smeltery import settings
from smeltery.operators.skew import ensure_parallelism
from smeltery.sources.feeds import DELIMITER, non_blank_lines
from smeltery.sources.folders import OwnFolder
from smeltery.sources.scratch import scratch_folder, write_parquet
from smeltery.streaming.landing import LandingZone
from smeltery.streaming.runs import StreamRun, await_queries
from smeltery.warehouse import Warehouse

StreamJob = Callable[[DataFrame, StreamRun], Sequence[StreamingQuery]]
"""Starts the queries of a streaming job over an input stream."""

_NUM_BATCHES = 3

# Each partition has its own state store, which is opened and committed in every micro-batch.
_MIN_KEYS_PER_PARTITION = 50_000


def backfill_rows(
    df: DataFrame, job: StreamJob, warehouse: Warehouse, state_key: str
) -> None:
    """Replay stored rows in arbitrary order through a job whose state is keyed by `state_key`."""
    spark = df.sparkSession
    staging = scratch_folder(spark, "waiting")
    batch_id = pmod(monotonically_increasing_id(), lit(_NUM_BATCHES))
    batched_df = ensure_parallelism(df).withColumn("wave", batch_id)
    num_keys = write_parquet(
        batched_df, staging, "wave", keys=approx_count_distinct(state_key)
    )["keys"]
    target_partitions = math.ceil(num_keys / _MIN_KEYS_PER_PARTITION)
    num_partitions = min(max(target_partitions, 1), settings.shuffle_partitions(spark))
    run = StreamRun(
        warehouse, scratch_folder(spark, "progress").path, partitions=num_partitions
    )
    _land_in_batches(
        staging, lambda landing: job(landing.read_rows(spark, df.schema), run)
    )


def backfill_feed(
    lines_df: DataFrame, columns: Sequence[str], job: StreamJob, warehouse: Warehouse
) -> None:
    """Replay stored feed lines through a job. All lines of a file land in the same batch.

    The files land as delimited bundles, which are written without a shuffle at any file size.
    """
    spark = lines_df.sparkSession
    staging = scratch_folder(spark, "waiting")
    batch_id = pmod(F.hash("file_id"), lit(_NUM_BATCHES)).alias("wave")
    line = concat_ws(DELIMITER, "file_id", "text").alias("line")
    non_blank_lines(lines_df).select(batch_id, line).write.partitionBy("wave").text(
        staging.path
    )
    run = StreamRun(warehouse, scratch_folder(spark, "progress").path)
    _land_in_batches(
        staging, lambda landing: job(landing.read_bundles(spark, columns), run)
    )


def _land_in_batches(
    staging: OwnFolder, start_queries: Callable[[LandingZone], Sequence[StreamingQuery]]
) -> None:
    landing_folder = scratch_folder(staging.spark, "landing")
    landing_folder.create()
    batches = staging.names()
    max_batch_files = max(
        (staging.child(batch).count_files() for batch in batches), default=1
    )
    landing = LandingZone(
        landing_folder.path, min(max_batch_files, LandingZone.files_per_batch)
    )
    for run_batches in (batches[:-1], batches[-1:]):
        for batch in run_batches:
            staging.child(batch).move_to(landing_folder.child(batch))
        await_queries(start_queries(landing))
