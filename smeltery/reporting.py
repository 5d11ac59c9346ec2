"""Job reporting helpers: status and duration logging, and small metrics DataFrames."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from time import perf_counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


@contextmanager
def reported(job: str) -> Iterator[None]:
    """Log the status and duration of the `with` block. Exceptions propagate."""
    status = "failed"
    start = perf_counter()
    try:
        yield
        status = "succeeded"
    finally:
        level = logging.INFO if status == "succeeded" else logging.ERROR
        log.log(
            level, "job=%s status=%s seconds=%.2f", job, status, perf_counter() - start
        )


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small report DataFrame, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
