"""Tests that incremental refreshes match a full refresh and skip already processed loads."""

import pytest
from pyspark.sql.functions import col

from smeltery import cli
from smeltery.datasets import MUNICIPIOS
from smeltery.plans.incremental import partitioned_table_name, catch_up
from smeltery.plans.layers import to_gold, to_silver
from smeltery.sources.inputs import read_input
from tests.awkward import LOAD_DATES
from tests.support import INJECTED_FAILURE_MESSAGE, to_multiset, append_failing_row

SILVER = MUNICIPIOS.silver_table
COUNTS = partitioned_table_name(MUNICIPIOS.gold_table)


@pytest.fixture
def loads(spark, awkward_dir):
    return read_input(spark, awkward_dir, "municipios_loads")


def publish_bronze_loads(warehouse, loads, dates=LOAD_DATES) -> None:
    warehouse.publish(
        loads.where(col("ingestion_date").isin(dates)), MUNICIPIOS.bronze_table
    )


def assert_matches_full_refresh(warehouse, bronze) -> None:
    silver = to_silver(bronze, MUNICIPIOS)
    assert to_multiset(warehouse.read(SILVER).select(*silver.columns)) == to_multiset(
        silver
    )
    assert to_multiset(warehouse.read(MUNICIPIOS.gold_table)) == to_multiset(
        to_gold(silver, MUNICIPIOS)
    )


def test_catch_up_processes_only_new_loads_including_late_arrivals(warehouse, loads):
    initial_dates = [LOAD_DATES[1], LOAD_DATES[4]]
    publish_bronze_loads(warehouse, loads, initial_dates)
    assert catch_up(warehouse, MUNICIPIOS) == initial_dates
    assert catch_up(warehouse, MUNICIPIOS) == []
    existing_files = set(warehouse.read(SILVER).inputFiles())

    remaining_dates = [day for day in LOAD_DATES if day not in initial_dates]
    publish_bronze_loads(warehouse, loads, remaining_dates)
    assert catch_up(warehouse, MUNICIPIOS) == remaining_dates
    assert existing_files < set(warehouse.read(SILVER).inputFiles())
    assert_matches_full_refresh(warehouse, loads)


@pytest.mark.parametrize("stops_at", [SILVER, COUNTS, MUNICIPIOS.gold_table])
def test_catch_up_resumes_after_failed_run(warehouse, loads, monkeypatch, stops_at):
    publish_bronze_loads(warehouse, loads)
    original_stage = warehouse.stage

    def stage_with_failure(df, table, partition_by=None):
        return original_stage(
            append_failing_row(df) if table == stops_at else df, table, partition_by
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(warehouse, "stage", stage_with_failure)
        catch_up(warehouse, MUNICIPIOS)
    catch_up(warehouse, MUNICIPIOS)
    assert_matches_full_refresh(warehouse, loads)


def test_cli_redo_reprocesses_corrected_and_deleted_loads(
    warehouse, loads, monkeypatch
):
    monkeypatch.setattr(cli, "open_warehouse", lambda *_: warehouse)
    publish_bronze_loads(warehouse, loads)
    cli.main(["catch-up", "--log-level=error"])

    deleted_date, corrected_date = map(str, LOAD_DATES[:2])
    day = col("ingestion_date")
    revised = loads.where(
        (day != deleted_date) & ((day != corrected_date) | (col("state") == "SP"))
    )
    publish_bronze_loads(warehouse, revised)
    cli.main(["catch-up", "--log-level=error", "--redo", deleted_date, corrected_date])
    assert_matches_full_refresh(warehouse, revised)
