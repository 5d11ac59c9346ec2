"""Detect renamed columns from their values and load them under their canonical names.

If a sender renames ``state`` to ``uf``, matching columns by name silently loads nulls. The rename
can still be detected because the column's values overlap with the register's ``state`` values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    count_if,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from smeltery.datasets import MUNICIPIOS
from smeltery.functions.labels import first_matching_label
from smeltery.functions.text import standardize
from smeltery.operators.skew import find_hot_keys, lookup_join
from smeltery.plans.schemas import EXPORTS_BRONZE, exports_to_bronze
from smeltery.sources.exports import field, read_headers, read_records
from smeltery.sources.inputs import read_input
from smeltery.sources.scratch import materialize
from smeltery.warehouse import Warehouse, scratch_warehouse

_KNOWN_COLUMNS = list(MUNICIPIOS.columns)
_COLUMN_KEY = ["sender", "column_name"]


def match_columns(files_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Match each sender's unrecognised columns to the columns of `reference_df` by value.

    Each value maps to the reference column where it is most frequent. `stands_for` is the column
    that more than half of the values map to, or null. `matching_share` is the best candidate's
    share. Values are trimmed and upper-cased, and blanks are ignored.
    """
    counts = materialize(_count_unknown_column_values(files_df))
    hot_keys = find_hot_keys(counts.rows, ["value"], counts.count)
    total = F.sum("count")
    matches = {
        name: F.sum(when(col("home") == name, col("count"))) for name in _KNOWN_COLUMNS
    }
    has_majority = {
        name: 2 * match_count > total for name, match_count in matches.items()
    }
    return (
        lookup_join(
            counts.rows,
            _dominant_column_by_value(reference_df),
            ["value"],
            hot=hot_keys,
        )
        .groupBy(*_COLUMN_KEY)
        .agg(
            total.alias("value_count"),
            first_matching_label(has_majority).alias("stands_for"),
            (greatest(lit(0), *matches.values()) / total).alias("matching_share"),
        )
    )


def _count_unknown_column_values(files_df: DataFrame) -> DataFrame:
    return (
        read_records(files_df)
        .withColumn(
            "column_name", explode_outer(array_except("columns", lit(_KNOWN_COLUMNS)))
        )
        .select(*_COLUMN_KEY, standardize(field(col("column_name"))).alias("value"))
        .where(col("value") != "")
        .groupBy(*_COLUMN_KEY, "value")
        .count()
    )


def _dominant_column_by_value(reference_df: DataFrame) -> DataFrame:
    """Map each value to its most frequent column (`home`), since fields are sometimes swapped."""
    unpivoted_df = reference_df.unpivot([], _KNOWN_COLUMNS, "column_name", "value")
    counts = {name: count_if(col("column_name") == name) for name in _KNOWN_COLUMNS}
    max_count = greatest(*counts.values())
    dominant = first_matching_label(
        {name: count == max_count for name, count in counts.items()}
    )
    return unpivoted_df.groupBy(standardize(col("value")).alias("value")).agg(
        dominant.alias("home")
    )


def resolve_column_aliases(
    files_df: DataFrame, matches_df: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the files joined with their aliases, and a header name expression per column.

    Each file uses the canonical name if its header has it, and otherwise the first alias.
    `matches_df` maps `sender` and `column_name` to `stands_for`, as returned by `match_columns`.
    """
    mapping = materialize(
        matches_df.select(*_COLUMN_KEY, "stands_for").where(isnotnull("stands_for"))
    )
    headers_df = read_headers(files_df).select(
        "*", posexplode("columns").alias("place", "column_name")
    )
    aliases = materialize(
        lookup_join(headers_df, mapping.rows, _COLUMN_KEY, table_rows=mapping.count)
        .where(~array_contains("columns", col("stands_for")))
        .groupBy("export_id")
        .pivot("stands_for", _KNOWN_COLUMNS)
        .agg(min_by("column_name", "place"))
        .select("export_id", struct(*_KNOWN_COLUMNS).alias("stand_in"))
    )
    # There is one row per export, so the join key cannot be skewed.
    joined_df = lookup_join(
        files_df, aliases.rows, ["export_id"], table_rows=aliases.count, hot=()
    )
    sources = {
        name: coalesce(col("stand_in")[name], lit(name)) for name in _KNOWN_COLUMNS
    }
    return joined_df, sources


def match_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each sender's renamed id, name and state columns from their values."""
    files_df = read_input(spark, data_dir, "export_files")
    return match_columns(files_df, read_input(spark, data_dir, "municipios_raw"))


def ingest_renamed_exports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load files with headers into bronze, mapping renamed columns to their canonical names."""
    warehouse = warehouse or scratch_warehouse(spark)
    files_df = read_input(spark, data_dir, "export_files")
    bronze_df = exports_to_bronze(
        *resolve_column_aliases(files_df, match_renamed_columns(spark, data_dir))
    )
    return warehouse.publish_and_read(bronze_df, EXPORTS_BRONZE)
