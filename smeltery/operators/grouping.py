"""Aggregations to one row per key. All partially aggregate hot keys before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    count_alias: str,
    max_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count rows per key and take the maximum of each of `max_columns` (alias to source column)."""
    max_exprs = [
        F.max(column).alias(name) for name, column in (max_columns or {}).items()
    ]
    return df.groupBy(*keys).agg(count("*").alias(count_alias), *max_exprs)


def min_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the `order_by` values of each key's first row in ascending order, with nulls last.

    Any additional `aggregates` are computed over all of the key's rows in the same pass.
    """
    sort_fields = []
    for name in order_by:
        sort_fields += [isnull(name).alias(f"{name}_is_null"), col(name)]
    agg_df = df.groupBy(*keys).agg(
        F.min(struct(*sort_fields)).alias("_best"), *aggregates
    )
    return _unpack_best(agg_df, order_by)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the largest `order_by` values for each key. Nulls sort lowest."""
    columns = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    agg_df = df.groupBy(*keys).agg(F.max(struct(*columns)).alias("_best"))
    return _unpack_best(agg_df, columns).select(*df.columns)


def _unpack_best(agg_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return agg_df.withColumns({name: col(f"_best.{name}") for name in columns}).drop(
        "_best"
    )
