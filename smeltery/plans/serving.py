"""Serving-layer jobs built on silver: zone assignment, a sorted export and extra aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    lit,
    when,
)

from smeltery.functions.labels import first_matching_label
from smeltery.operators.cleaning import UNKNOWN
from smeltery.operators.grouping import min_per_key, summarize
from smeltery.operators.ordering import add_window_measures, sum_before
from smeltery.operators.skew import find_hot_keys, lookup_join
from smeltery.plans.register import LoadCalendar, silver_rows
from smeltery.sources.extracts import read_extract, write_extract
from smeltery.sources.inputs import read_input
from smeltery.sources.scratch import materialize, scratch_folder
from smeltery.warehouse import Warehouse, scratch_warehouse


def assign_zones(silver_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add the `zone` and `rule_id` of the first rule whose `states` contain the row's state.

    Rules are deduplicated by state before the join, so overlapping rules cannot cause fan-out.
    """
    state_rules_df = rules_df.select(
        explode("states").alias("state"), "rule_id", "zone"
    )
    first_rules = materialize(
        min_per_key(state_rules_df, ["state"], ["rule_id", "zone"])
    )
    joined_df = lookup_join(
        silver_df, first_rules.rows, ["state"], table_rows=first_rules.count
    )
    zone = coalesce("zone", lit(UNKNOWN))
    return joined_df.select(*silver_df.columns, zone.alias("zone"), "rule_id")


def roll_up_regions(silver_df: DataFrame) -> DataFrame:
    """Count rows and distinct ids by state, region and total, with each share of its parent."""
    level = first_matching_label(
        {"total": grouping("region") == 1, "region": grouping("state") == 1}, "state"
    )
    rollup_df = materialize(
        silver_df.rollup("region", "state").agg(
            level.alias("rollup_level"),
            count("*").alias("municipality_count"),
            count_distinct("municipio_id").alias("distinct_ids"),
        )
    ).rows
    is_state = col("rollup_level") == "state"
    # At most seven rows: the five regions, the unknown region, and the total (null region).
    parents_df = rollup_df.where(~is_state).select(
        col("region").alias("parent"), col("municipality_count").alias("parent_count")
    )
    is_parent = col("parent").eqNullSafe(when(is_state, col("region")))
    return rollup_df.join(broadcast(parents_df), is_parent).select(
        "rollup_level",
        "region",
        "state",
        "municipality_count",
        "distinct_ids",
        (col("municipality_count") / col("parent_count")).alias("parent_share"),
    )


def counts_by_load(bronze_df: DataFrame) -> DataFrame:
    """Count silver rows per load and state, with the previous load's count, ranked as in gold.

    A state that was in the previous load but not in the current one gets a row with a count of 0.
    """
    counts_df = summarize(silver_rows(bronze_df), ["ingestion_date", "state"], "count")
    with_previous = materialize(
        LoadCalendar.of(bronze_df).beside_load_before(counts_df, ["state"])
    )
    # Dirty state values have unbounded cardinality, so avoid ranking a whole load in one task.
    ranked_df = add_window_measures(
        with_previous.rows.withColumn("shortfall", -col("count")),
        ["ingestion_date"],
        ["shortfall", "state"],
        {"states_ahead": sum_before(lit(1))},
        hot=find_hot_keys(with_previous.rows, ["ingestion_date"], with_previous.count),
    )
    return ranked_df.select(
        "ingestion_date",
        "state",
        col("count").alias("municipality_count"),
        col("count_before").alias("previous_count"),
        (col("states_ahead") + 1).cast("int").alias("state_rank"),
    )


def classify_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each silver row to a service zone using manually maintained, ordered state lists."""
    silver_df = silver_rows(read_input(spark, data_dir, "municipios_raw")).drop(
        "region"
    )
    return assign_zones(silver_df, read_input(spark, data_dir, "zone_rules"))


def export_sorted_silver(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all silver rows as numbered delimited files, latest load first, and read them back."""
    folder = folder or scratch_folder(spark, "extract").path
    silver_df = silver_rows(read_input(spark, data_dir, "municipios_loads"))
    order_by = [
        desc("ingestion_date"),
        *map(asc, ["state", "municipio_name", "municipio_id"]),
    ]
    write_extract(silver_df, order_by, folder)
    return read_extract(spark, folder, silver_df.schema)


def gold_region_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish row and distinct municipality counts by state, by region and in total."""
    warehouse = warehouse or scratch_warehouse(spark)
    rollup_df = roll_up_regions(
        silver_rows(read_input(spark, data_dir, "municipios_raw"))
    )
    return warehouse.publish_and_read(rollup_df, "gold.municipios_by_region")


def gold_backfill_by_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill and publish the per-state gold metrics as of each load."""
    warehouse = warehouse or scratch_warehouse(spark)
    history_df = counts_by_load(read_input(spark, data_dir, "municipios_loads"))
    return warehouse.publish_and_read(history_df, "gold.municipios_by_state_history")
