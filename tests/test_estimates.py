"""Tests for approximate aggregates and sampling, checked against exact results and error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date

from pyspark.sql.functions import col, lit

from smeltery.plans import estimates
from smeltery.plans.quality import audit_sample_by_state, sample_by_state
from smeltery.plans.register_sql import cleaned_subquery, silver
from tests.support import to_multiset, run_sql


def test_approx_distinct_ids_are_within_five_percent(spark, data_dir):
    sql = f"""
    SELECT state, ingestion_date, count(*), count(DISTINCT municipio_id)
    FROM {silver("municipios_loads")} GROUP BY GROUPING SETS ((state, ingestion_date), (state))"""
    exact = {row[:2]: row[2:] for row in run_sql(sql, data_dir)[1]}
    actual = estimates.approx_distinct_ids(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(exact)
    for row in actual:
        row_count, id_count = exact[row[:2]]
        assert row.row_count == row_count
        assert abs(row.approx_ids - id_count) <= (
            max(2, 0.05 * id_count) if id_count else 0
        )


def test_incremental_loads_merge_into_bounded_size_sketches(spark, warehouse):
    def make_load(first_id: int, day: date):
        ids = spark.range(first_id, first_id + 300_000).select(col("id").cast("int"))
        load_columns = {"state": lit("SP"), "ingestion_date": lit(day)}
        return ids.toDF("municipio_id").withColumns(load_columns)

    first = make_load(0, date(2024, 1, 1))
    second = make_load(200_000, date(2024, 2, 1))
    for batch in (first, second, first.union(second)):
        sketches = estimates.add_sketches(warehouse, batch)
    overall = (
        estimates.estimate_distinct_ids(sketches)
        .where("ingestion_date IS NULL")
        .first()
    )
    assert overall.row_count == 600_000
    assert abs(overall.approx_ids - 500_000) < 25_000
    assert max(len(row.sketch) for row in sketches.collect()) < 17_000


def check_frequent_names(actual: list, exact: dict) -> None:
    total = sum(exact.values())
    assert {row[0] for row in actual} >= {
        name for name in exact if exact[name] >= 0.001 * total
    }
    for name, estimate, total_rows in actual:
        assert total_rows == total
        assert exact[name] >= 0.0005 * total >= abs(estimate - exact[name])


def test_frequent_names_are_within_error_bounds(spark, data_dir):
    sql = f"""
    SELECT municipio_name, count(*) FROM {cleaned_subquery("municipios_loads")}
    WHERE municipio_name <> '' GROUP BY 1"""
    actual = estimates.approx_frequent_names(spark, data_dir).collect()
    check_frequent_names(actual, dict(run_sql(sql, data_dir)[1]))


def test_frequent_names_are_within_error_bounds_when_sketches_overflow(spark):
    name_expr = """CASE WHEN id % 3 = 0 THEN 'COMMON' WHEN id % 999 = 1 THEN 'JUST IN'
                   WHEN id % 2001 = 2 THEN 'JUST OUT' WHEN id < 1000 THEN 'ONE BURST'
                   ELSE string(id) END"""
    df = spark.range(600_000, numPartitions=11).selectExpr(
        "'1' AS municipio_id", f"{name_expr} AS municipio_name", "'SP' AS state"
    )
    exact = dict(df.groupBy("municipio_name").count().collect())
    actual = estimates.find_frequent_names(df).collect()
    assert {row[0] for row in actual} == {"COMMON", "JUST IN", "ONE BURST"}
    check_frequent_names(actual, exact)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""
    SELECT DISTINCT change_id, region, changed_at, published_at
    FROM {cleaned_subquery("municipio_changes")}"""
    delays = defaultdict(list)
    for _, region, changed_at, published_at in run_sql(sql, data_dir)[1]:
        delays[region].append((published_at - changed_at).total_seconds())
    actual = estimates.approx_change_delays(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (key, len(values)) for key, values in delays.items()
    )
    for region, count, *quantiles in actual:
        sorted_delays = sorted(delays[region])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low = math.floor((probability - 0.005) * count)
            high = math.ceil((probability + 0.005) * count)
            assert (
                sorted_delays[max(low, 1) - 1]
                <= estimate
                <= sorted_delays[min(high, count) - 1]
            )


def test_audit_sample_has_up_to_twenty_distinct_records_per_stratum(spark, data_dir):
    sql = f"""
    SELECT DISTINCT if(region = 'UNKNOWN', region, state), municipio_id, municipio_name, state
    FROM {silver("municipios_raw")}"""
    records = run_sql(sql, data_dir)[1]
    sizes = Counter(record[0] for record in records)
    sample = audit_sample_by_state(spark, data_dir).collect()
    assert not to_multiset(sample) - to_multiset(
        (record[0], sizes[record[0]], *record[1:]) for record in records
    )
    assert Counter(row.stratum for row in sample) == {
        key: min(n, 20) for key, n in sizes.items()
    }


def test_audit_sample_is_reproducible_and_not_biased_toward_low_ids_or_duplicates(
    spark,
):
    records = spark.range(4000).selectExpr(
        "id AS municipio_id", "'X' municipio_name", "'SP' state"
    )
    with_duplicates = records.union(records.where("municipio_id < 500")).repartition(5)
    sample = to_multiset(sample_by_state(records, 1000, seed=1))
    assert sample == to_multiset(sample_by_state(with_duplicates, 1000, seed=1))
    assert sample != to_multiset(sample_by_state(records, 1000, seed=2))
    assert 450 < sum(row[2] < 2000 for row in sample) < 550
