"""Extracts for external consumers: globally sorted, headerless delimited files."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from smeltery import settings
from smeltery.functions.text import NONCHARACTER
from smeltery.operators.ordering import add_row_numbers
from smeltery.sources.folders import Folder
from smeltery.sources.scratch import computed_once, observe

log = logging.getLogger(__name__)

_DIALECT = {
    "sep": ";",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Hidden file that lists the columns and lets a rerun recognise the folder as an extract.
_MARKER_FILE = "_COLUMNS"

# Spark pads part numbers to five digits, so file names sort numerically only up to this limit.
_MAX_FILES = 100_000


def write_extract(df: DataFrame, order_by: Sequence[Column], path: str) -> int:
    """Write `df` as UTF-8 files that are globally sorted by `order_by` when read in name order.

    Every line starts with a row number, so consumers can check completeness. Fields are separated
    by ';' and quoted as in RFC 4180; null is an empty field and '' is ``""``.

    The files are staged next to `path` and moved there when complete. An existing extract is
    backed up to a sibling folder whose name starts with ``_replaced``; if `path` contains anything
    else, `FileExistsError` is raised. Returns the number of rows written.
    """
    spark = df.sparkSession
    target = Folder(spark, path)
    if target.names() and not target.child(_MARKER_FILE).exists():
        raise FileExistsError(f"{path} holds something other than an earlier extract")
    parent = Folder(spark, target.absolute_path().rpartition("/")[0])
    staging = parent.fresh("_draft")
    num_files = _MAX_FILES if settings.shuffle_partitions(spark) > _MAX_FILES else None
    # A global sort scans its input twice: once to sample range boundaries, and once to shuffle.
    with computed_once(df) as cached_df:
        numbered_df = add_row_numbers(cached_df, order_by, "row_no", num_files)
    observed_df, observation = observe(numbered_df)
    with staging.removed_on_failure():
        observed_df.write.options(**_DIALECT, maxRecordsPerFile=0).csv(staging.path)
        staging.write_text(
            _MARKER_FILE, _DIALECT["sep"].join(observed_df.columns) + "\n"
        )
        _commit_extract(staging, target, aside=parent.fresh("_replaced"))
    row_count = observation.get["count"]
    log.info("extract=%s rows_written=%d", path, row_count)
    return row_count


def _commit_extract(staging: Folder, target: Folder, aside: Folder) -> None:
    """Move any existing extract to `aside`, then `staging` to `target`. Roll back on failure."""
    if target.exists():
        target.move_to(aside)
    try:
        staging.move_to(target)
    except BaseException:
        if aside.exists():
            aside.move_to(target)
        raise


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an extract, with `row_no` as the first column. `schema` describes the other columns."""
    extract_schema = StructType([StructField("row_no", LongType()), *schema])
    # A non-empty nullValue lets Spark distinguish an empty field from a quoted empty string.
    reader = spark.read.options(**_DIALECT, multiLine=True, nullValue=NONCHARACTER)
    return reader.schema(extract_schema).csv(path)
