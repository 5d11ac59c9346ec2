"""Ingestion, schema evolution and drift reports for exports that vary by sender and over time."""

from collections import Counter
from collections.abc import Iterable, Mapping
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_union,
    bool_and,
    col,
    count,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    nullifzero,
    percentile_approx,
    posexplode,
    struct,
    timestamp_diff,
    trim,
    when,
)

from smeltery.datasets import MUNICIPIOS
from smeltery.functions.casts import iso_date
from smeltery.functions.labels import first_matching_label
from smeltery.operators.ordering import previous_value, add_window_measures
from smeltery.operators.skew import find_hot_keys
from smeltery.reporting import create_report_df
from smeltery.sources.exports import field, read_headers, read_records
from smeltery.sources.feeds import text_schema
from smeltery.sources.inputs import read_input
from smeltery.warehouse import Warehouse, ddl, scratch_warehouse

EXPORTS_BRONZE = "bronze.municipios_exports"
EVOLVING_BRONZE = "bronze.exports"

EXPORT_ORDER = ("exported_at", "export_id")

# Lineage columns that record the source of each row in a table of appended files.
ORIGIN_COLUMNS = ("source_export_id", "source_record_no", "load_run_no")

# Candidate non-string column types, narrowest first, with the value types that each accepts.
_COMPATIBLE_TYPES = {
    "boolean": ("boolean",),
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
    "date": ("date",),
}


def read_export_records(
    files_df: DataFrame, sources: Mapping[str, Column] | None = None
) -> DataFrame:
    """Read the files' records and add the municipality columns, matched by name and trimmed.

    `sources` overrides the header name to read for a column, as an expression evaluated per file.
    """
    header_names = {name: lit(name) for name in MUNICIPIOS.columns} | dict(
        sources or {}
    )
    values = {name: trim(field(source)) for name, source in header_names.items()}
    return read_records(files_df).where(col("record_no") > 0).withColumns(values)


def exports_to_bronze(
    files_df: DataFrame, sources: Mapping[str, Column] | None = None
) -> DataFrame:
    """Convert exports to bronze rows, numbered per file, with the export date as ingestion date."""
    return read_export_records(files_df, sources).select(
        "export_id",
        col("record_no").cast("bigint"),
        *MUNICIPIOS.columns,
        col("exported_at").cast("date").alias("ingestion_date"),
    )


def storage_name(name: str) -> str:
    """Return a catalog-safe column name for a header name. Most names are unchanged.

    Names that a catalog would alter or that could collide are percent-encoded and prefixed with a
    space. No trimmed name starts with a space, so `header_name` can decode without extra metadata.
    """
    is_case_safe = all(
        len(char.upper()) > 1 or char.upper().lower() == char for char in name
    )
    is_safe = name.isprintable() and is_case_safe and "${" not in name
    return (
        name
        if is_safe and name not in ORIGIN_COLUMNS
        else f" {quote(name, safe='').lower()}"
    )


def header_name(column: str) -> str:
    """Decode a stored column name back to its header name."""
    return unquote(column[1:]) if column.startswith(" ") else column


def stored_fields(columns: Iterable[Row]) -> list[Column]:
    """Return an expression for each listed column's value, aliased to its storage name."""
    return [field(lit(name)).alias(storage_name(name)) for name, *_ in columns]


def list_columns(files_df: DataFrame) -> list[Row]:
    """List the header names in first-seen order, each with its first export and file count."""
    first_seen = F.min(struct(*EXPORT_ORDER, "place"))
    return (
        read_headers(files_df)
        .select(*EXPORT_ORDER, posexplode("columns").alias("place", "column_name"))
        .groupBy("column_name")
        .agg(first_seen.alias("first"), count("*").alias("file_count"))
        .orderBy("first")
        .select("column_name", "first.export_id", "file_count")
        .collect()
    )


def append_exports(warehouse: Warehouse, table: str, files_df: DataFrame) -> list[Row]:
    """Append the files' records to an all-string table, first adding any missing columns.

    Existing data files are not rewritten. Returns the files' columns from `list_columns`.
    """
    warehouse.create_if_missing(table, text_schema(MUNICIPIOS.columns))
    columns = list_columns(files_df)
    records_df = read_records(files_df).where(col("record_no") > 0)
    warehouse.append(records_df.select(*stored_fields(columns)), table)
    return columns


def load_evolving_table(
    warehouse: Warehouse, table: str, batches: Iterable[DataFrame]
) -> DataFrame:
    """Rebuild a table from batches of files, oldest first, and return per-column statistics."""
    spark = warehouse.spark
    if warehouse.exists(table):
        warehouse.publish(
            warehouse.read(table).select(*MUNICIPIOS.columns).where("false"), table
        )
    added_by = dict.fromkeys(MUNICIPIOS.columns)
    file_counts = Counter()
    for files_df in batches:
        for name, export_id, file_count in append_exports(warehouse, table, files_df):
            added_by.setdefault(name, export_id)
            file_counts[name] += file_count

    warehouse.create_if_missing(table, text_schema(MUNICIPIOS.columns))
    table_df = warehouse.read(table)
    count_exprs = [count(ddl.identifier(column)) for column in table_df.columns]
    total_rows, *non_null_counts = table_df.agg(count("*"), *count_exprs).first()
    names = map(header_name, table_df.columns)
    report_rows = [
        (
            name,
            position,
            added_by[name],
            file_counts[name],
            non_nulls,
            total_rows - non_nulls,
        )
        for position, (name, non_nulls) in enumerate(
            zip(names, non_null_counts), start=1
        )
    ]
    schema = (
        "column_name string, column_no int, added_by bigint, file_count bigint, "
        "filled_rows bigint, null_rows bigint"
    )
    return create_report_df(spark, report_rows, schema)


def detect_schema_drift(files_df: DataFrame) -> DataFrame:
    """Return the columns added, removed or moved between each sender's consecutive files.

    A column has moved if its position among the columns common to both files differs, so adding or
    removing a column doesn't count as moving those after it.
    """
    lagged_df = add_window_measures(
        read_headers(files_df),
        ["sender"],
        EXPORT_ORDER,
        {"earlier": previous_value(struct("export_id", "columns"))},
        hot=find_hot_keys(files_df, ["sender"]),
    )
    old = col("earlier.columns")
    new = col("columns")
    name = col("column_name")

    def position_in(columns: Column) -> Column:
        return nullifzero(array_position(columns, name)).cast("int")

    change_type = first_matching_label(
        {
            "added": position_in(old).isNull(),
            "removed": position_in(new).isNull(),
            "moved": position_in(array_intersect(old, new))
            != position_in(array_intersect(new, old)),
        }
    )
    return (
        lagged_df.where(old != new)
        .withColumn("column_name", explode(array_union(old, new)))
        .select(
            "export_id",
            name,
            "sender",
            col("earlier.export_id").alias("previous_export_id"),
            change_type.alias("change_type"),
            position_in(old).alias("old_position"),
            position_in(new).alias("new_position"),
        )
        .where(isnotnull("change_type"))
    )


def infer_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per sender and column."""
    type_counts_df = (
        read_records(files_df)
        .withColumn("column_name", explode_outer("columns"))
        .where(isnotnull("column_name"))
        .select("sender", "column_name", trim(field(col("column_name"))).alias("value"))
        .groupBy("sender", "column_name", _narrowest_type(col("value")).alias("kind"))
        .count()
    )
    value_count = F.sum(when(isnotnull("kind"), col("count")).otherwise(0))
    fits_all = {
        name: bool_and(col("kind").isin(*types))
        for name, types in _COMPATIBLE_TYPES.items()
    }
    return type_counts_df.groupBy("sender", "column_name").agg(
        first_matching_label(fits_all, "string").alias("inferred_type"),
        value_count.alias("value_count"),
    )


def _narrowest_type(value: Column) -> Column:
    """Return the narrowest type that fits a value, or null if the value is null or empty."""
    number = value.try_cast("bigint")
    range_checks = {
        "int": number.between(-(2**31), 2**31 - 1),
        "bigint": number.isNotNull(),
    }
    return (
        when(
            value.rlike(r"\A[+-]?\d++\z"), first_matching_label(range_checks, "double")
        )
        .when(value.rlike(r"\A[+-]?\d++\.\d++\z"), "double")
        .when(value.rlike(r"\A(?i:true|false)\z"), "boolean")
        .when(iso_date(value).isNotNull(), "date")
        .when(value != "", "string")
    )


def ingest_headed_exports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load files with headers into bronze, regardless of delimiter, encoding or column order."""
    warehouse = warehouse or scratch_warehouse(spark)
    bronze_df = exports_to_bronze(read_input(spark, data_dir, "export_files"))
    return warehouse.publish_and_read(bronze_df, EXPORTS_BRONZE)


def evolve_bronze_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the exports to bronze in two batches, oldest first, evolving the table's schema."""
    files_df = read_input(spark, data_dir, "export_files")
    epoch_seconds = timestamp_diff(
        "second", expr("TIMESTAMP_NTZ'1970-01-01'"), "exported_at"
    )
    median = files_df.agg(percentile_approx(epoch_seconds, 0.5)).collect()[0][0]
    batches = [
        files_df.where(epoch_seconds <= median),
        files_df.where(epoch_seconds > median),
    ]
    return load_evolving_table(
        warehouse or scratch_warehouse(spark), EVOLVING_BRONZE, batches
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each sender's columns changed from file to file."""
    return detect_schema_drift(read_input(spark, data_dir, "export_files"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a silver type for each sender's columns, using all values rather than a sample."""
    return infer_types(read_input(spark, data_dir, "export_files"))
