"""Streaming file sources for landing zones."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructField, StructType

from smeltery.sources.feeds import DIALECT, text_schema

# By default a stream ignores files that are a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LandingZone:
    """A directory that receives complete, immutable files and is scanned recursively.

    Attributes:
        path: the root directory.
        files_per_batch: maximum new files per micro-batch; the rest are left for later batches.
    """

    path: str
    files_per_batch: int = 10_000

    def read_rows(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read incoming Parquet files as a stream."""
        return self._reader(spark).schema(schema).parquet(self.path)

    def read_records(
        self,
        spark: SparkSession,
        columns: Sequence[str],
        file_format: str = "csv",
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read incoming files as a stream of string columns, parsed the same way as a `Feed`."""
        reader_options = {
            **(DIALECT if file_format == "csv" else {}),
            **(options or {}),
        }
        reader = (
            self._reader(spark).schema(text_schema(columns)).options(**reader_options)
        )
        return reader.format(file_format).load(self.path)

    def read_feed(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Read incoming delimited files as a stream, with `file_id` as the first column.

        Each file must arrive, whole or in parts, in a directory named ``file_id=<number>``.
        """
        records_df = self.read_records(spark, columns)
        file_id = regexp_extract("_metadata.file_path", r"/file_id=(-?\d+)/[^/]*$", 1)
        return records_df.select(file_id.try_cast("bigint").alias("file_id"), *columns)

    def read_bundles(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Like `read_feed`, but for bundled files where each line starts with its `file_id`.

        A stream must list, open and track every file, so bundling reduces small-file overhead.
        """
        schema = StructType([StructField("file_id", LongType()), *text_schema(columns)])
        return self._reader(spark).schema(schema).options(**DIALECT).csv(self.path)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge=MAX_FILE_AGE,
        )
