"""Each refresh step as a standalone job, for checking its effect on a delivery in isolation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from smeltery.datasets import MUNICIPIOS, REGIONS
from smeltery.functions.text import standardize
from smeltery.operators import cleaning
from smeltery.operators.grouping import summarize
from smeltery.plans.layers import gold_order, to_gold
from smeltery.plans.refresh import (
    use_archive_as_bronze,
    landed_municipios,
    refresh,
    runs_to_df,
    input_table_as_feed,
)
from smeltery.plans.register import DELIVERY_DATE, silver_rows
from smeltery.sources.inputs import read_input
from smeltery.warehouse import scratch_warehouse


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest delivery's files into string columns, preserving padding and nulls."""
    return landed_municipios(spark, data_dir).feed.read(spark, MUNICIPIOS.columns)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived loads by table name, the same way silver reads bronze."""
    warehouse = scratch_warehouse(spark)
    use_archive_as_bronze(warehouse, data_dir)
    return warehouse.read(MUNICIPIOS.bronze_table)


def sink_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a delivery to a new namespace and table, and read it back."""
    raw_df = read_input(spark, data_dir, "municipios_raw")
    return scratch_warehouse(spark).publish_and_read(raw_df, "raw.municipios")


def sink_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of archived loads with a delivery, replacing both data and schema."""
    warehouse = scratch_warehouse(spark)
    use_archive_as_bronze(warehouse, data_dir)
    raw_df = read_input(spark, data_dir, "municipios_raw")
    return warehouse.publish_and_read(raw_df, MUNICIPIOS.bronze_table)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a delivery with the id renamed, the state standardised and the name length added."""
    raw_df = read_input(spark, data_dir, "municipios_raw")
    return raw_df.withColumnRenamed("municipio_id", "raw_id").withColumns(
        {"state": standardize(col("state")), "name_length": length("municipio_name")}
    )


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a delivery's rows with a null id, as in silver. Blank ids are kept."""
    raw_df = read_input(spark, data_dir, "municipios_raw")
    return cleaning.drop_null_rows(raw_df, MUNICIPIOS.required)


def classify_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the state of each row in a delivery and map it to a region."""
    df = cleaning.standardize_text(
        read_input(spark, data_dir, "municipios_raw"), ["state"]
    )
    return cleaning.classify(df, "state", "region", REGIONS)


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from every column of a delivery, as in bronze."""
    return cleaning.trim_columns(
        read_input(spark, data_dir, "municipios_raw"), MUNICIPIOS.columns
    )


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and upper-case a delivery's names and states, as in silver."""
    raw_df = read_input(spark, data_dir, "municipios_raw")
    return cleaning.standardize_text(raw_df, MUNICIPIOS.text_columns)


def cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw id of a delivery with its silver integer value, or null if the cast fails."""
    raw_df = read_input(spark, data_dir, "municipios_raw")
    ids_df = raw_df.select(col("municipio_id").alias("raw_id"), "municipio_id")
    return cleaning.cast_columns(ids_df, MUNICIPIOS.types)


def stamp_ingestion_date(
    spark: SparkSession, data_dir: str, run_date: date = DELIVERY_DATE
) -> DataFrame:
    """Add the run date to every row of a delivery as its ingestion date, as in bronze."""
    return cleaning.add_ingestion_date(
        read_input(spark, data_dir, "municipios_raw"), run_date
    )


def count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a delivery's silver rows per state, including duplicates."""
    silver_df = silver_rows(read_input(spark, data_dir, "municipios_raw"))
    return summarize(silver_df, ["state"], "municipality_count")


def latest_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived row count and latest ingestion date per region and state."""
    silver_df = silver_rows(read_input(spark, data_dir, "municipios_loads"))
    return summarize(
        silver_df, ["region", "state"], "row_count", {"last_seen": "ingestion_date"}
    )


def sort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the archived loads' gold rows, in gold sort order, without writing any layer."""
    silver_df = silver_rows(read_input(spark, data_dir, "municipios_loads"))
    return to_gold(silver_df, MUNICIPIOS).orderBy(gold_order(MUNICIPIOS))


def rows_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh scratch tables from a delivery, and report how many rows each layer wrote."""
    dataset = MUNICIPIOS.fed_by(input_table_as_feed(data_dir, "municipios_raw"))
    runs = refresh(scratch_warehouse(spark), dataset)
    return runs_to_df(spark, runs).select("layer", "rows_written")
