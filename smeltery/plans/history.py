"""Derive each municipality's change history from the archive of full loads.

Every job first deduplicates each load to one record per id. This collapses the many placeholder-id
rows before the shuffle, and leaves each window partition with at most one row per load.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from smeltery.operators.grouping import min_per_key
from smeltery.operators.skew import ensure_parallelism
from smeltery.plans.register import (
    RECORD_ORDER,
    LoadCalendar,
    rows_with_integer_id,
    records_by_load,
    with_region,
)
from smeltery.sources.inputs import read_input
from smeltery.warehouse import Warehouse, scratch_warehouse


def get_latest_records(bronze: DataFrame) -> DataFrame:
    """Return the latest record for each id, with its first and last load dates and row count."""
    df = rows_with_integer_id(bronze).withColumn("age", -unix_date("ingestion_date"))
    latest_df = min_per_key(
        df,
        ["municipio_id"],
        ["age", *RECORD_ORDER],
        F.min("ingestion_date").alias("first_seen"),
        F.max("ingestion_date").alias("last_seen"),
        count("*").alias("row_count"),
    )
    return with_region(latest_df).select(
        "municipio_id",
        "municipio_name",
        "state",
        "region",
        "first_seen",
        "last_seen",
        "row_count",
    )


def diff_loads(bronze: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive loads."""
    df = _records_with_adjacent_loads(bronze)
    record = col("record")
    null_record = lit(None).cast(df.schema["record"].dataType)
    upsert_event = struct(
        when(isnotnull("load_before"), col("ingestion_date")).alias("ingestion_date"),
        col("record_before").alias("old"),
        record.alias("new"),
    )
    delete_event = struct(
        when(~col("in_load_after"), col("load_after")).alias("ingestion_date"),
        record.alias("old"),
        null_record.alias("new"),
    )
    op = when(isnull("old"), "I").when(isnull("new"), "D").otherwise("U")
    return (
        df.select("municipio_id", inline(array(upsert_event, delete_event)))
        .where(isnotnull("ingestion_date") & ~equal_null("old", "new"))
        .select(
            "ingestion_date",
            "municipio_id",
            op.alias("op"),
            col("old.municipio_name").alias("old_name"),
            col("old.state").alias("old_state"),
            col("new.municipio_name").alias("new_name"),
            col("new.state").alias("new_state"),
        )
    )


def versions_from_loads(bronze: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per id and run of consecutive loads with equal name and state.

    `valid_to` is the date of the first load after the run, or null for the current version.
    """
    df = _records_with_adjacent_loads(bronze).withColumn(
        "opens", ~equal_null("record", "record_before")
    )
    running_window = _by_load().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def value_at_version_start(column: str) -> Column:
        return F.max(when(col("opens"), col(column))).over(running_window)

    # Keep the last row of each version, so no task has to hold its versions in aggregation state.
    return (
        df.select(
            "municipio_id",
            value_at_version_start("ingestion_date").alias("valid_from"),
            col("load_after").alias("valid_to"),
            "municipio_name",
            "state",
            (col("times_seen") - value_at_version_start("times_seen") + 1).alias(
                "load_count"
            ),
            lead("opens", default=True).over(_by_load()).alias("closes"),
        )
        .where("closes")
        .drop("closes")
    )


def _by_load() -> WindowSpec:
    return Window.partitionBy("municipio_id").orderBy("ingestion_date")


def _records_with_adjacent_loads(bronze: DataFrame) -> DataFrame:
    """Return each load's records with adjacent load dates, previous record and next-load presence.

    `times_seen` is the running count of loads containing the id, including the current load.
    """
    calendar = LoadCalendar.of(bronze)
    load_date = col("ingestion_date")
    window = _by_load()
    fields = ["municipio_name", "state"]
    # Apply the window to base columns only. Columns derived before it would be shuffled too.
    windowed_df = records_by_load(ensure_parallelism(bronze)).withColumns(
        {
            "times_seen": row_number().over(window),
            "last_seen": lag(load_date).over(window),
            "next_seen": lead(load_date).over(window),
            "last_record": struct(
                *[lag(name).over(window).alias(name) for name in fields]
            ),
        }
    )
    adjacent_loads_df = windowed_df.withColumns(
        {
            "record": struct(*fields),
            "load_before": calendar.before(load_date),
            "load_after": calendar.after(load_date),
        }
    )
    in_previous_load = col("last_seen") == col("load_before")
    return adjacent_loads_df.withColumns(
        {
            "record_before": when(in_previous_load, col("last_record")),
            "in_load_after": equal_null("next_seen", "load_after"),
        }
    ).drop("last_seen", "next_seen", "last_record")


def silver_latest_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the latest record of every municipality that appears in any load."""
    warehouse = warehouse or scratch_warehouse(spark)
    latest_df = get_latest_records(read_input(spark, data_dir, "municipios_loads"))
    return warehouse.publish_and_read(latest_df, "silver.municipios_latest")


def load_diff(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a change log derived from consecutive full loads, for a source with no CDC feed."""
    warehouse = warehouse or scratch_warehouse(spark)
    changes = diff_loads(read_input(spark, data_dir, "municipios_loads"))
    return warehouse.publish_and_read(changes, "silver.municipios_load_changes")


def load_version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the archive of full loads as an SCD Type 2 history of each id."""
    warehouse = warehouse or scratch_warehouse(spark)
    versions = versions_from_loads(read_input(spark, data_dir, "municipios_loads"))
    return warehouse.publish_and_read(versions, "silver.municipios_load_versions")
