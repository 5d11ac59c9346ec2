"""Data quality: row validation, column profiling and row count reconciliation."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
    xxhash64,
)

from smeltery.datasets import DISTRITOS, MUNICIPIOS, Dataset
from smeltery.functions.casts import convert
from smeltery.functions.labels import all_matching_labels
from smeltery.functions.text import standardize
from smeltery.operators.cleaning import (
    UNKNOWN,
    drop_null_rows,
    add_ingestion_date,
    trim_columns,
)
from smeltery.operators.skew import lookup_join
from smeltery.plans.refresh import use_archive_as_bronze, refresh
from smeltery.plans.register import (
    EARLIER_DELIVERY_DATE,
    PLACEHOLDER_ID,
    clean_rows,
    has_known_state,
    has_name,
    has_usable_id,
    rows_with_integer_id,
    silver_rows,
    with_region,
)
from smeltery.sources.inputs import read_input
from smeltery.sources.scratch import materialize
from smeltery.warehouse import Warehouse, scratch_warehouse

log = logging.getLogger(__name__)

QUARANTINED_ROWS = "quarantine.municipios"


def _clean_with_raw_values(df: DataFrame) -> DataFrame:
    """Clean every row, preserving its original values in the `raw` struct."""
    return clean_rows(df.withColumn("raw", struct(*MUNICIPIOS.columns)))


def _row_rules() -> dict[str, Column]:
    """Return each row-level rule's failure condition, for `_clean_with_raw_values` output."""
    return {
        "missing_id": isnull("raw.municipio_id"),
        "bad_id": isnotnull("raw.municipio_id") & isnull("municipio_id"),
        "placeholder_id": col("municipio_id") == PLACEHOLDER_ID,
        "missing_name": ~has_name("raw.municipio_name"),
        "unknown_state": ~has_known_state(),
    }


def validate_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into cleaned valid rows and rejected rows with raw values and `reasons`."""
    cleaned = _clean_with_raw_values(raw)
    record = struct("municipio_name", "state")
    conflicts = materialize(
        cleaned.groupBy("municipio_id")
        .agg((F.min(record) != F.max(record)).alias("is_conflicting"))
        .where(col("is_conflicting") & has_usable_id())
    )
    reasons = all_matching_labels(
        {**_row_rules(), "conflicting_id": col("is_conflicting")}
    )
    flagged = lookup_join(
        cleaned, conflicts.rows, ["municipio_id"], table_rows=conflicts.count
    )
    validated = flagged.withColumn("reasons", reasons)
    valid = validated.where(col("reasons") == "").drop(
        "raw", "is_conflicting", "reasons"
    )
    return valid, validated.where(col("reasons") != "").select("raw.*", "reasons")


def count_rule_violations(bronze: DataFrame) -> DataFrame:
    """Count the rows that fail each rule in each load. All rules are evaluated in one pass."""
    usable_id = when(has_usable_id(), col("municipio_id"))
    failures = [
        count_if(condition).alias(name) for name, condition in _row_rules().items()
    ]
    duplicate_count = (count(usable_id) - count_distinct(usable_id)).alias(
        "repeated_id"
    )
    return (
        _clean_with_raw_values(bronze)
        .groupBy("ingestion_date")
        .agg(count("*").alias("checked_rows"), *failures, duplicate_count)
        .unpivot(["ingestion_date", "checked_rows"], None, "rule_name", "failed_rows")
        .select("ingestion_date", "rule_name", "checked_rows", "failed_rows")
        .withColumn("failed_share", col("failed_rows") / col("checked_rows"))
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute exact per-group statistics for raw text columns: nulls, blanks, lengths and mode."""
    value, frequency = col("value"), col("count")
    value_counts = (
        df.unpivot(list(by), list(columns), "column_name", "value")
        .groupBy(*by, "column_name", "value")
        .count()
    )

    def frequency_if(condition: Column) -> Column:
        return when(condition, frequency).otherwise(0)

    mode_sort_key = when(value.isNotNull(), struct(-frequency, value))
    return value_counts.groupBy(*by, "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(frequency_if(value.isNull())).alias("null_rows"),
        F.sum(frequency_if(trim(value) == "")).alias("blank_rows"),
        count(value).alias("distinct_values"),
        F.min(length(value)).alias("min_length"),
        F.max(length(value)).alias("max_length"),
        F.min(mode_sort_key)["value"].alias("top_value"),
        F.max(frequency_if(value.isNotNull())).alias("top_rows"),
    )


def find_conversion_losses(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count values nulled by silver's type conversion, by column and `shape`, with an example.

    `shape` replaces each run of digits with 9 and each run of letters with a, to show which
    formats the conversion doesn't support yet: '1.200,5 km' has the shape '9.9,9 a'.
    """
    bronze = drop_null_rows(trim_columns(raw, dataset.columns), dataset.required)
    failed_casts = [
        when(convert(col(name), data_type).isNull(), col(name)).alias(name)
        for name, data_type in dataset.types.items()
    ]
    shape = regexp_replace(regexp_replace("value", r"\p{L}++", "a"), r"\d++", "9")
    return (
        bronze.select(lit(dataset.name).alias("dataset"), *failed_casts)
        .unpivot("dataset", None, "column_name", "value")
        .where(isnotnull("value"))
        .groupBy("dataset", "column_name", shape.alias("shape"))
        .agg(count("*").alias("row_count"), F.min("value").alias("example"))
    )


def find_conflicting_ids(bronze: DataFrame) -> DataFrame:
    """Find ids with conflicting records within a load, and count their distinct names and states.

    A first pass over the key columns finds ids duplicated within a load. The distinct counts are
    then computed only for those ids.
    """
    keys = ["ingestion_date", "municipio_id"]
    counts = (
        rows_with_integer_id(bronze).groupBy(*keys).agg(count("*").alias("row_count"))
    )
    duplicates = materialize(counts.where(col("row_count") > 1))
    return (
        lookup_join(
            silver_rows(bronze), duplicates.rows, keys, table_rows=duplicates.count
        )
        .where(isnotnull("row_count"))
        .groupBy(*keys, "row_count")
        .agg(
            # Wrap in a struct so that null counts as a distinct value.
            count_distinct(struct("municipio_name", "state")).alias("record_variants"),
            count_distinct(struct("municipio_name")).alias("name_variants"),
            count_distinct(struct("state")).alias("state_variants"),
        )
        .where(col("record_variants") > 1)
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Reconcile per-state row counts across the three layers, allowing for dropped null-id rows."""
    state = standardize(col("state")).alias("state")
    is_null_id = isnull("municipio_id")
    layers = [
        bronze.groupBy(state).agg(
            count("*").alias("bronze_rows"), count_if(is_null_id).alias("dropped_rows")
        ),
        silver.groupBy(state).agg(
            count("*").alias("silver_rows"), count_if(is_null_id).alias("untyped_rows")
        ),
        gold.select(state, col("municipality_count").alias("gold_count")),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layers
    )
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in unioned.columns[1:]]
    expected = col("bronze_rows") - col("dropped_rows")
    is_balanced = (col("silver_rows") == expected) & (col("gold_count") == expected)
    return unioned.groupBy("state").agg(*totals).withColumn("balanced", is_balanced)


def sample_by_state(silver: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample `size` distinct records per known state, with all other records as one more stratum.

    Records with the smallest seeded hash are selected, so the sample doesn't depend on row order
    or duplicates. Spark keeps each task's `size` smallest before shuffling by state.
    """
    columns = list(MUNICIPIOS.columns)
    stratum = when(has_known_state(), col("state")).otherwise(UNKNOWN)
    deduplicated = silver.select(*columns).distinct().withColumn("stratum", stratum)
    # Safe to broadcast: at most 28 rows, for the known states plus UNKNOWN.
    sizes = deduplicated.groupBy("stratum").agg(count("*").alias("stratum_size"))
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = xxhash64(lit(seed), *columns, *map(isnull, columns))
    row_number = F.row_number().over(
        Window.partitionBy("stratum").orderBy(row_hash, *columns)
    )
    sampled = deduplicated.withColumn("place", row_number).where(col("place") <= size)
    return sampled.join(broadcast(sizes), "stratum").select(
        "stratum", "stratum_size", *columns
    )


def silver_quarantine(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = EARLIER_DELIVERY_DATE,
) -> DataFrame:
    """Publish valid rows to silver, quarantine the rest, and return the quarantine table."""
    warehouse = warehouse or scratch_warehouse(spark)
    valid, invalid = validate_rows(read_input(spark, data_dir, "municipios_raw"))
    rejected_count = warehouse.publish(invalid, QUARANTINED_ROWS)
    silver = add_ingestion_date(valid.drop("region"), run_date)
    accepted_count = warehouse.publish(with_region(silver), MUNICIPIOS.silver_table)
    log.info("rows_accepted=%d rows_rejected=%d", accepted_count, rejected_count)
    return warehouse.read(QUARANTINED_ROWS)


def quality_report_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every quality rule on every load to track data quality over time."""
    return count_rule_violations(read_input(spark, data_dir, "municipios_loads"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw text columns of every load."""
    loads = read_input(spark, data_dir, "municipios_loads")
    return profile_columns(loads, MUNICIPIOS.columns, by=["ingestion_date"])


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver's type conversion failures by value format, for both datasets."""
    municipios = find_conversion_losses(
        read_input(spark, data_dir, "municipios_raw"), MUNICIPIOS
    )
    districts = find_conversion_losses(
        read_input(spark, data_dir, "distritos_raw"), DISTRITOS
    )
    return municipios.union(districts)


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ids with conflicting records in a load, which inflate gold counts and break lookups."""
    return find_conflicting_ids(read_input(spark, data_dir, "municipios_loads"))


def layer_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish silver and gold, then reconcile the stored tables' row counts with bronze."""
    warehouse = warehouse or scratch_warehouse(spark)
    use_archive_as_bronze(warehouse, data_dir)
    refresh(warehouse, MUNICIPIOS, ["silver", "gold"])
    tables = (MUNICIPIOS.bronze_table, MUNICIPIOS.silver_table, MUNICIPIOS.gold_table)
    return reconcile_layers(*map(warehouse.read, tables))


def audit_sample_by_state(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of equal size from every state, for manual review."""
    return sample_by_state(
        silver_rows(read_input(spark, data_dir, "municipios_raw")), size, seed
    )
