"""Approximate metrics from small, mergeable sketches, which avoid shuffling the whole archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from smeltery.plans.register import clean_rows, has_name, silver_rows
from smeltery.plans.stamps import row_fingerprint, fingerprint_loads
from smeltery.sources.inputs import read_input
from smeltery.warehouse import Warehouse, scratch_warehouse

ID_SKETCHES = "gold.municipio_id_sketches"

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14

# With this many counters, the sketch overcounts by at most 0.022% of rows and never undercounts.
_NAME_COUNTERS = 10_000

# Partial sketches are first merged in this many groups, so that no single task receives them all.
_MERGE_GROUPS = 512

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def sketch_ids(silver_df: DataFrame) -> DataFrame:
    """Compute a row count, HyperLogLog sketch of ids and fingerprint for each state and load."""
    return silver_df.groupBy("state", "ingestion_date").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("municipio_id", _SKETCH_PRECISION).alias("sketch"),
        F.sum(row_fingerprint(silver_df)).alias("stamp"),
    )


def add_sketches(
    warehouse: Warehouse, silver_df: DataFrame, table: str = ID_SKETCHES
) -> DataFrame:
    """Compute and store sketches for new or changed loads, and return the full sketch table."""
    if not warehouse.exists(table):
        return warehouse.publish_and_read(sketch_ids(silver_df), table)
    stored_df = warehouse.read(table)
    stored_fingerprints = dict(
        stored_df.groupBy("ingestion_date").agg(F.sum("stamp").cast("string")).collect()
    )
    refresh_dates = [
        day
        for day, fingerprint in fingerprint_loads(silver_df).items()
        if stored_fingerprints.get(day) != fingerprint
    ]
    needs_refresh = col("ingestion_date").isin(refresh_dates)
    sketches_df = stored_df.where(~needs_refresh).unionByName(
        sketch_ids(silver_df.where(needs_refresh))
    )
    return warehouse.publish_and_read(sketches_df, table)


def estimate_distinct_ids(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct ids per state and load, plus a per-state rollup row with a null date."""
    grouping_sets = [["state", "ingestion_date"], ["state"]]
    return sketches_df.groupingSets(grouping_sets, "state", "ingestion_date").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_ids"),
    )


def find_frequent_names(df: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find cleaned names that occur in at least `min_support` of named rows, with estimated counts.

    Counts come from a frequent-items sketch and may be overestimated by up to 0.022% of all rows,
    so names just below the threshold may be included. There are no false negatives when
    `min_support` is at least 0.0005 (0.05%).
    """
    partial_sketches_df = (
        clean_rows(df.where(has_name()))
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .agg(
            expr(f"approx_top_k_accumulate(municipio_name, {_NAME_COUNTERS})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an unreadable empty sketch.
    merged_df = partial_sketches_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_NAME_COUNTERS})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = expr(f"approx_top_k_estimate(sketch, {_NAME_COUNTERS})")
    return merged_df.select(
        inline(estimates).alias("municipio_name", "approx_rows"), "total_rows"
    ).where(col("approx_rows") / col("total_rows") >= min_support)


def delay_quantiles(changes_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delay from change to publication, in seconds, per region."""
    delay = (
        (col("published_at") - col("changed_at")).cast("decimal(18,6)").cast("double")
    )
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    estimates = percentile_approx("delay", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        clean_rows(changes_df)
        .select("change_id", "region", delay.alias("delay"))
        .distinct()
        .groupBy("region")
        .agg(
            count("*").alias("change_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def approx_distinct_ids(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store sketches of each load's ids and estimate distinct municipalities from the sketches."""
    silver_df = silver_rows(read_input(spark, data_dir, "municipios_loads"))
    return estimate_distinct_ids(
        add_sketches(warehouse or scratch_warehouse(spark), silver_df)
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent names in the archive, such as default values, in a single pass."""
    return find_frequent_names(read_input(spark, data_dir, "municipios_loads"))


def approx_change_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate publication latency to help decide how long consumers should wait for late changes."""
    return delay_quantiles(read_input(spark, data_dir, "municipio_changes"))
