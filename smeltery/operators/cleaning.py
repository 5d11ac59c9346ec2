"""Row-level cleaning transformations. All are shuffle-free and support batch and streaming."""

from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, current_date, explode_outer, lit, trim

from smeltery.functions.casts import convert, convert_or_fail
from smeltery.functions.labels import group_label
from smeltery.functions.text import standardize

UNKNOWN = "UNKNOWN"


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim spaces, preserving case, tabs and non-breaking spaces. All-space values become ''."""
    return df.withColumns({name: trim(name) for name in columns})


def standardize_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim spaces and convert to uppercase, preserving accents."""
    return df.withColumns({name: standardize(col(name)) for name in columns})


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`, using filters that allow predicate pushdown."""
    for name in columns:
        df = df.where(col(name).isNotNull())
    return df


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast string columns. Invalid values become null, or fail the job if `strict` is set."""
    return df.withColumns(
        {
            name: (
                convert_or_fail(col(name), dtype, name)
                if strict
                else convert(col(name), dtype)
            )
            for name, dtype in types.items()
        }
    )


def classify(
    df: DataFrame,
    source_col: str,
    target_col: str,
    groups: Mapping[str, Collection[str]],
    default: str = UNKNOWN,
) -> DataFrame:
    """Add `target_col` with the label of the first group that contains the `source_col` value."""
    return df.withColumn(target_col, group_label(col(source_col), groups, default))


def add_ingestion_date(df: DataFrame, run_date: date | None = None) -> DataFrame:
    """Add `ingestion_date` from `run_date`, defaulting to today in the session time zone."""
    return df.withColumn(
        "ingestion_date", lit(run_date) if run_date else current_date()
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but block pushdown of later filters on it.

    Use this for expensive expressions, which Spark would otherwise inline into the filter once per
    reference. The explode acts as an optimization barrier.
    """
    return df.withColumn(name, value).withColumn(name, explode_outer(array(name)))
