"""Jobs that join districts to their parent municipalities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from smeltery.datasets import DISTRITOS
from smeltery.functions.labels import first_matching_label
from smeltery.operators.cleaning import trim_columns
from smeltery.operators.grouping import max_row_per_key
from smeltery.operators.skew import lookup_join
from smeltery.plans.changes import resolve_successors
from smeltery.plans.layers import to_silver
from smeltery.plans.register import PLACEHOLDER_ID, has_usable_id, records, silver_rows
from smeltery.sources.inputs import read_input
from smeltery.warehouse import Warehouse, scratch_warehouse


def clean_districts(raw_df: DataFrame) -> DataFrame:
    """Convert raw district rows to silver, dropping rows whose `distrito_id` is not an integer."""
    silver_df = to_silver(trim_columns(raw_df, DISTRITOS.columns), DISTRITOS)
    return silver_df.where(isnotnull("distrito_id"))


def aggregate_districts_by_state(
    municipios_df: DataFrame, districts_df: DataFrame
) -> DataFrame:
    """Compute each state's municipality count and its district count, population and area.

    Both raw feeds are deduplicated by id, and districts are pre-aggregated by parent, so the join
    is one-to-one regardless of how many districts a parent has.
    """
    order_cols = ["population", "area_km2", "municipio_id"]
    cleaned_df = clean_districts(districts_df).select("distrito_id", *order_cols)
    parent_totals_df = (
        max_row_per_key(cleaned_df, ["distrito_id"], order_cols)
        .groupBy("municipio_id")
        .agg(
            count("*").alias("district_count"),
            F.sum("population").alias("population"),
            F.sum("area_km2").alias("area_km2"),
        )
    )
    sum_exprs = [
        coalesce(F.sum(field.name), lit(0)).cast(field.dataType).alias(field.name)
        for field in parent_totals_df.schema[1:]
    ]
    return (
        records(municipios_df)
        .where(has_usable_id())
        .join(parent_totals_df, "municipio_id", "left")
        .groupBy("state")
        .agg(count("*").alias("municipality_count"), *sum_exprs)
    )


def find_orphans(
    districts_df: DataFrame, delivery_df: DataFrame, loads_df: DataFrame
) -> DataFrame:
    """Find districts with no valid parent in the current delivery.

    Each row includes the reason and the date the parent last appeared in `loads_df`, if any.
    """
    current_df = silver_rows(delivery_df).select(
        "municipio_id", lit(True).alias("is_current")
    )
    archived_df = silver_rows(loads_df).select("municipio_id", "ingestion_date")
    parents_df = (
        current_df.unionByName(archived_df, allowMissingColumns=True)
        .groupBy("municipio_id")
        .agg(
            F.max("is_current").alias("is_current"),
            F.max("ingestion_date").alias("last_seen"),
        )
    )
    reason = first_matching_label(
        {
            "no_parent_id": isnull("municipio_id"),
            "placeholder": col("municipio_id") == PLACEHOLDER_ID,
            "no_longer_delivered": isnotnull("last_seen"),
        },
        "never_seen",
    )
    district_keys_df = clean_districts(districts_df).select(
        "distrito_id", "municipio_id"
    )
    last_seen = when(has_usable_id(), col("last_seen"))
    return (
        lookup_join(district_keys_df, parents_df, ["municipio_id"])
        .where(~has_usable_id() | isnull("is_current"))
        .select(
            "distrito_id",
            "municipio_id",
            reason.alias("reason"),
            last_seen.alias("last_seen"),
        )
        .distinct()
    )


def find_new_parents(districts_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Find districts whose parent was retired in the change log, and look up its successor.

    `new_municipio_id` is null if the chain ends without a successor or contains a cycle;
    `outcome` indicates which.
    """
    successors_df = resolve_successors(changes_df).withColumnRenamed(
        "current_id", "new_municipio_id"
    )
    district_keys_df = clean_districts(districts_df).select(
        "distrito_id", "municipio_id"
    )
    return (
        lookup_join(
            district_keys_df.where(has_usable_id()), successors_df, ["municipio_id"]
        )
        .where(isnotnull("outcome"))
        .select("distrito_id", "municipio_id", "outcome", "new_municipio_id")
        .distinct()
    )


def gold_districts_by_state(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the municipality count, district count, population and area per state."""
    warehouse = warehouse or scratch_warehouse(spark)
    totals_df = aggregate_districts_by_state(
        read_input(spark, data_dir, "municipios_raw"),
        read_input(spark, data_dir, "distritos_raw"),
    )
    return warehouse.publish_and_read(totals_df, "gold.distritos_by_state")


def orphan_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the districts whose municipality isn't in the current delivery, with the reason."""
    tables = ("distritos_raw", "municipios_raw", "municipios_loads")
    return find_orphans(*[read_input(spark, data_dir, name) for name in tables])


def reparent_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map districts of merged municipalities to their new parent so that they aren't orphaned."""
    districts_df = read_input(spark, data_dir, "distritos_raw")
    return find_new_parents(
        districts_df, read_input(spark, data_dir, "municipio_changes")
    )
