"""Tests for jobs on a plug-in catalog, using a test double compiled if a JDK is available."""

import pytest

from smeltery.datasets import MUNICIPIOS
from smeltery.jobs import JOBS
from smeltery.plans.maintenance import expire_loads
from smeltery.sources.inputs import read_input
from tests.awkward import LOAD_DATES
from tests.support import assert_matches_sql, to_multiset, get_reference_sql

TABLE_WRITING_JOBS = [
    "refresh_feed_to_gold",
    "silver_clean",
    "refresh_new_loads",
    "quality_gate_publish",
    "reload_one_date",
    "cdc_merge_silver",
    "cdc_update_gold",
    "stream_cdc_upsert",
]


@pytest.mark.parametrize("name", TABLE_WRITING_JOBS)
def test_job_matches_reference_sql(spark, catalog, awkward_dir, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, catalog), get_reference_sql(name), awkward_dir
    )


def test_replaced_table_uses_provider_and_preserves_properties(spark, catalog):
    table = "demo.numbers"
    assert catalog.publish(spark.range(10), table, properties={"steward": "us"}) == 10
    assert catalog.publish(spark.range(4).toDF("other"), table) == 4
    assert to_multiset(
        spark.table("plugged.demo.numbers").select("other")
    ) == to_multiset(spark.range(4))
    assert catalog.properties(table) == {"format-version": "2", "steward": "us"}
    assert ("Provider", "iceberg", "") in to_multiset(
        spark.sql("DESCRIBE EXTENDED plugged.demo.numbers")
    )


def test_schema_evolution_matches_default_catalog(spark, catalog, awkward_dir):
    job = JOBS["evolve_bronze_schema"]
    assert to_multiset(job(spark, awkward_dir, catalog)) == to_multiset(
        job(spark, awkward_dir)
    )


def test_incremental_refresh_does_not_rewrite_earlier_loads(
    spark, catalog, awkward_dir, caplog
):
    JOBS["refresh_new_loads"](spark, awkward_dir, catalog)
    caplog.clear()
    with caplog.at_level("INFO", "smeltery"):
        JOBS["refresh_new_loads"](spark, awkward_dir, catalog)
    write_logs = [line for line in caplog.messages if "rows_written" in line]
    assert write_logs and all(line.startswith("table=gold.") for line in write_logs)


def test_expires_loads_past_retention(spark, catalog, awkward_dir):
    table = MUNICIPIOS.bronze_table
    catalog.publish(
        read_input(spark, awkward_dir, "municipios_loads"), table, "ingestion_date"
    )
    assert expire_loads(catalog, table, retention_days=90) == LOAD_DATES[:2]
    assert {row.ingestion_date for row in catalog.read(table).collect()} == set(
        LOAD_DATES[2:]
    )
