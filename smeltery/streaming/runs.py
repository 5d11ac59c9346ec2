"""Checkpoints, triggers and sinks for running streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from smeltery import settings
from smeltery.sources.folders import Folder
from smeltery.streaming.landing import MAX_FILE_AGE
from smeltery.warehouse import FolderWarehouse, Warehouse

# Keep state on disk rather than on the heap, and checkpoint only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_TARGET = "target"


@dataclass(frozen=True)
class StreamRun:
    """Configuration for starting a streaming job's queries.

    Attributes:
        warehouse: the warehouse that holds the job's tables.
        progress: the shared checkpoint directory. A run resumes from any existing checkpoints.
        interval: the trigger interval, such as "1 minute". If unset, the queries process all
            available input and then stop.
        partitions: the number of state partitions; defaults to the session's shuffle partitions.
            It can't be changed after a query's first start.
    """

    warehouse: Warehouse
    progress: str
    interval: str | None = None
    partitions: int | None = None

    def append_to(self, table: str, df: DataFrame) -> StreamingQuery:
        """Append a stream to a table. Spark's sink commits each batch exactly once.

        A plain Parquet table must be owned by a single stream. A table populated by another writer
        is rejected, because Spark would hide its existing rows and skip the new stream's batches as
        already committed. A table that another job has since replaced is also rejected, because
        resuming the stream would make it unreadable.
        """
        self.warehouse.create_if_missing(table, df.schema)
        if isinstance(self.warehouse, FolderWarehouse):
            self._claim(table, self.warehouse.location(table))
        with self._writer(df, table) as writer:
            return writer.toTable(self.warehouse.qualified(table))

    def follow(self, table: str, upstream_query: StreamingQuery) -> DataFrame:
        """Read a table as a stream containing only the rows that `upstream_query` has committed.

        Without an interval, a query only sees data available at its start, so this first waits for
        the upstream query to finish.
        """
        if not self.interval:
            await_queries([upstream_query])
        reader = self.warehouse.spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        return reader.table(self.warehouse.qualified(table))

    def publish_to(self, table: str, agg_df: DataFrame) -> StreamingQuery:
        """Overwrite a table with the full result of a streaming aggregation after each batch."""
        self.warehouse.create_if_missing(table, agg_df.schema)
        return self.update(
            table,
            agg_df,
            lambda batch_df: self.warehouse.publish(batch_df, table),
            "complete",
        )

    def update(
        self,
        table: str,
        df: DataFrame,
        write_batch: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `write_batch` on each batch. It must be idempotent: a restart may replay a batch."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            # Clean up before writing, so readers of the replaced files have one batch to finish.
            self.warehouse.reclaim(table)
            write_batch(batch_df)

        with self._writer(df, table) as writer:
            return writer.outputMode(output_mode).foreachBatch(process_batch).start()

    @contextmanager
    def _writer(self, df: DataFrame, table: str) -> Iterator[DataStreamWriter]:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.trigger(**trigger)
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": self.partitions} if self.partitions else {}
        )
        # A query copies the session config when it starts, so the overrides can be temporary.
        with settings.configured(
            df.sparkSession, {**_STATE_STORE_CONF, **shuffle_conf}
        ):
            yield writer.option("checkpointLocation", self._progress_of(table).path)

    def _claim(self, table: str, location: str) -> None:
        """Record the sink location with the checkpoint, and verify that this stream owns it."""
        checkpoint = self._progress_of(table)
        if (
            not checkpoint.child(_TARGET).exists()
            and not self.warehouse.read(table).inputFiles()
        ):
            checkpoint.write_text(_TARGET, location)
        if (
            not checkpoint.child(_TARGET).exists()
            or checkpoint.read_text(_TARGET) != location
        ):
            raise ValueError(
                f"{table} was not written by the stream saved in {self.progress}"
            )

    def _progress_of(self, table: str) -> Folder:
        return Folder(self.warehouse.spark, self.progress).child(table)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
