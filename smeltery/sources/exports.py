"""Readers for exports from other offices: delimited files, each with its own header and dialect.

Each file is one row, with its bytes in `content` plus its `charset` and `delimiter`. Spark's CSV
reader supports one dialect per scan, so these files are decoded and parsed with column expressions
instead. This reads any mix of dialects in a single pass, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    decode,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    transform,
    trim,
    when,
)

from smeltery.functions.delimited import escape_regex, split_fields
from smeltery.functions.text import BYTE_ORDER_MARK
from smeltery.operators.skew import ensure_parallelism
from smeltery.sources.feeds import DELIMITER

_LATIN_1 = "ISO-8859-1"
_NON_BLANK_LINE_PATTERN = r"(?md)^[^\S\n]*+\S[^\n]*+"


def read_headers(files_df: DataFrame) -> DataFrame:
    """Return one row per non-blank file, with its header's `columns` in place of its content.

    Column names are trimmed, lower-cased and deduplicated (keeping the first occurrence). Empty
    names are dropped.
    """
    first_line = array_remove(
        array(regexp_extract("text", _NON_BLANK_LINE_PATTERN, 0)), ""
    )
    header_lines_df = _decode(files_df).withColumn("line", explode(first_line))
    return _with_header(header_lines_df, col("line")).drop(
        "text", "line", "header", "delimiter"
    )


def read_records(files_df: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with the file's attributes and its `columns`.

    Data records start at `record_no` 1. Record 0 is the header line, which has no values but keeps
    header-only files in the output. Use `field` to extract values from a row.
    """
    lines = regexp_extract_all("text", lit(_NON_BLANK_LINE_PATTERN), 0)
    split_df = (
        _decode(ensure_parallelism(files_df)).withColumn("lines", lines).drop("text")
    )
    fields = when(col("record_no") > 0, split_fields(col("line"), col("delimiter")))
    # Use an outer explode: an inner one makes Spark decode each file again to check it has lines.
    return (
        _with_header(split_df, get("lines", 0))
        .select("*", posexplode_outer("lines").alias("record_no", "line"))
        .where(isnotnull("line"))
        .withColumn("fields", fields)
        .drop("lines", "line", "delimiter")
    )


def field(name: Column) -> Column:
    """Look up a record's value by column name; null if the column or field is missing or empty."""
    index = array_position("header", name).cast("int") - 1
    return nullif(get("fields", index), lit(""))


def _decode(files_df: DataFrame) -> DataFrame:
    """Decode `content` into `text` with LF-terminated lines, and regex-escape `delimiter`."""
    content = col("content")
    bom = BYTE_ORDER_MARK.encode()
    start = when(content.substr(1, len(bom)) == lit(bom), len(bom) + 1).otherwise(1)
    utf8_text = make_valid_utf8(substr(content, start).cast("string"))
    text = when(col("charset") == _LATIN_1, decode(content, _LATIN_1)).otherwise(
        utf8_text
    )
    delimiter = coalesce(nullif("delimiter", lit("")), lit(DELIMITER))
    return files_df.withColumns(
        {
            "text": replace(concat(text, lit("\n")), lit("\r\n"), lit("\n")),
            "delimiter": escape_regex(delimiter),
        }
    ).drop("content", "charset")


def _with_header(files_df: DataFrame, first_line: Column) -> DataFrame:
    names = split_fields(first_line, col("delimiter"))
    df = files_df.withColumn("header", transform(names, lambda name: lower(trim(name))))
    return df.withColumn("columns", array_distinct(array_remove("header", "")))
