"""Raw feeds: headerless delimited files, read by position into string columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    lit,
    regexp_replace,
    substr,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from smeltery.functions.delimited import drop_carriage_return, is_blank
from smeltery.functions.text import BYTE_ORDER_MARK, NONCHARACTER
from smeltery.operators.cleaning import with_column_no_pushdown
from smeltery.operators.skew import lookup_join
from smeltery.sources.scratch import scratch_folder

DELIMITER = ";"

# Feeds have no escape character. Spark requires one, so use a code point that never occurs in text.
DIALECT = {"sep": DELIMITER, "header": "false", "escape": NONCHARACTER}

_BOM_FIRST_FIELD_PATTERN = rf'\A{BYTE_ORDER_MARK}[^{DELIMITER}"\r]*+(?!")'


@dataclass(frozen=True)
class Feed:
    """The location and format of a dataset's raw data.

    Attributes:
        path: a file, folder or glob pattern on any file system that Spark can access.
        format: "csv" for delimited text, or another Spark format that already has columns.
        options: reader options. For delimited text they override `DIALECT`.
    """

    path: str
    format: str = "csv"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Read the feed's records, with every column as a string.

        In delimited text, blank lines are skipped, missing and empty fields are null, extra fields
        are ignored, and a header line is treated as a regular record.
        """
        dialect = DIALECT if self.format == "csv" else {}
        reader = spark.read.schema(text_schema(columns)).options(
            **{**dialect, **self.options}
        )
        return reader.format(self.format).load(self.path)


def text_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a nullable string."""
    return StructType([StructField(name, StringType()) for name in columns])


def parse_line(text: Column, columns: Sequence[str]) -> Column:
    """Parse a feed line into a struct, splitting fields the same way as `Feed.read`."""
    return from_csv(text, text_schema(columns).simpleString(), DIALECT)


def non_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-blank stored feed lines, with the `text` column from `with_line_text`."""
    text = col("text")
    return with_column_no_pushdown(with_line_text(lines_df), "text", text).where(
        ~is_blank(text)
    )


def with_line_text(lines_df: DataFrame) -> DataFrame:
    """Add the normalised record `text` to stored feed lines (`file_id`, `line_no`, `line`).

    Strips each file's leading byte-order mark (BOM) and each line's trailing carriage return. Lines
    then parse the same at any position, so a file of any size can be processed in splits.
    """
    line = col("line")
    has_file_bom = (col("line_no") == col("_first")) & line.startswith(BYTE_ORDER_MARK)
    without_bom = when(has_file_bom, substr(line, lit(2))).otherwise(line)
    text = col("text")
    # Any other BOM is data. Quote it so that parsers don't strip it at the start of a split.
    quoted = regexp_replace(text, _BOM_FIRST_FIELD_PATTERN, '"$0"')
    return (
        _with_first_line_no(lines_df)
        .withColumn("text", without_bom)
        .withColumn(
            "text", when(text.startswith(BYTE_ORDER_MARK), quoted).otherwise(text)
        )
        .withColumn("text", drop_carriage_return(text))
        .drop("_first")
    )


def _with_first_line_no(lines_df: DataFrame) -> DataFrame:
    """Add `_first`, the minimum line number of each line's file.

    This is usually 1. An aggregation over the line numbers alone finds files that start elsewhere,
    and the join is skipped if there are none.
    """
    first_lines_df = lines_df.groupBy("file_id").agg(F.min("line_no").alias("_first"))
    offset_df = first_lines_df.where(col("_first") != 1)
    if count := offset_df.count():
        return lookup_join(lines_df, offset_df, ["file_id"], table_rows=count).fillna(
            {"_first": 1}
        )
    return lines_df.withColumn("_first", lit(1))


def land_lines(lines_df: DataFrame) -> Feed:
    """Write stored feed lines to scratch space as delimited files, one or more per task."""
    folder = scratch_folder(lines_df.sparkSession, "landing")
    text = col("text")
    # Spark would skip a line of control characters as blank. Append an empty field to prevent that.
    line = when((text < "!") & ~is_blank(text), concat(text, lit(DELIMITER))).otherwise(
        text
    )
    with_line_text(lines_df).select(line).write.text(folder.path)
    return Feed(folder.path)
