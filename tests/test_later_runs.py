"""Tests for rerunning jobs on the same warehouse after input changes or writes by other jobs."""

from datetime import date

import pytest

from smeltery import cli
from smeltery.datasets import MUNICIPIOS
from smeltery.jobs import JOBS
from smeltery.plans.incremental import catch_up, write_bronze_load
from smeltery.plans.refresh import LAYERS, refresh, rollback_last_refresh
from smeltery.sources.feeds import Feed
from smeltery.warehouse import FolderWarehouse, VersionedTable
from tests.support import to_multiset, make_df, write_parquet

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
TABLES = (MUNICIPIOS.bronze_table, MUNICIPIOS.silver_table, MUNICIPIOS.gold_table)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes or overwrites a single-load file in the archive."""
    (tmp_path / "municipios_loads.parquet").mkdir()

    def write_load(file_name: str, day: date, ids, state: str = "SP") -> str:
        rows = [(str(municipio_id), "a", state, day) for municipio_id in ids]
        write_parquet(
            tmp_path / "municipios_loads.parquet" / file_name, "municipios_loads", rows
        )
        return str(tmp_path)

    return write_load


@pytest.fixture
def refresh_from(warehouse, tmp_path):
    def write_and_refresh(csv_text: str, day: date, layers=LAYERS) -> None:
        feed_path = tmp_path / f"{day}.csv"
        feed_path.write_text(csv_text)
        refresh(warehouse, MUNICIPIOS.fed_by(Feed(str(feed_path))), layers, day)
        feed_path.unlink()

    return write_and_refresh


def read_table_contents(warehouse) -> list:
    return [
        to_multiset(df.select(*sorted(df.columns)))
        for df in map(warehouse.read, TABLES)
    ]


@pytest.mark.parametrize("name", ["approx_distinct_ids", "refresh_new_loads"])
def test_rerun_with_late_extended_and_corrected_loads_matches_fresh_run(
    spark, warehouse, deliver, name
):
    deliver("january", JAN, [1])
    JOBS[name](spark, deliver("march", MAR, range(5)), warehouse)
    deliver("february", FEB, range(3))
    deliver("more of january", JAN, range(50))
    data_dir = deliver("march", MAR, range(5), state="RS")
    assert to_multiset(JOBS[name](spark, data_dir, warehouse)) == to_multiset(
        JOBS[name](spark, data_dir)
    )


def test_quality_gate_validates_late_load_but_keeps_newer_load_published(
    spark, warehouse, deliver
):
    job = JOBS["quality_gate_publish"]
    deliver("january", JAN, range(10))
    job(spark, deliver("march", MAR, range(20)), warehouse)
    assert to_multiset(
        job(spark, deliver("february", FEB, range(9)), warehouse)
    ) == to_multiset(
        [
            (JAN, 10, 0, "accepted", JAN),
            (FEB, 9, 0, "accepted", MAR),
            (MAR, 20, 0, "accepted", MAR),
        ]
    )
    assert to_multiset(warehouse.read(MUNICIPIOS.gold_table)) == to_multiset(
        [("SP", 20, MAR)]
    )


def test_quality_gate_accepts_rejected_load_after_correction(spark, warehouse, deliver):
    job = JOBS["quality_gate_publish"]
    rejected = job(spark, deliver("january", JAN, range(4), state="ZZ"), warehouse)
    assert to_multiset(rejected) == to_multiset([(JAN, 4, 4, "too_many_faults", None)])
    accepted = job(spark, deliver("january", JAN, range(4)), warehouse)
    assert to_multiset(accepted) == to_multiset([(JAN, 4, 0, "accepted", JAN)])
    assert to_multiset(warehouse.read(MUNICIPIOS.gold_table)) == to_multiset(
        [("SP", 4, JAN)]
    )


def test_gold_can_be_refreshed_from_validated_silver(spark, warehouse, sample_dir):
    JOBS["silver_quarantine"](spark, sample_dir, warehouse, run_date=FEB)
    silver = warehouse.read(MUNICIPIOS.silver_table)
    assert silver.dtypes == JOBS["silver_clean"](spark, sample_dir).dtypes
    refresh(warehouse, MUNICIPIOS, ["gold"])
    gold = warehouse.read(MUNICIPIOS.gold_table).collect()
    assert sum(row.municipality_count for row in gold) == silver.count() > 0
    assert {row.reference_ingestion_date for row in gold} == {FEB}


def test_refreshes_roll_back_one_at_a_time_from_new_session(
    spark, warehouse, refresh_from
):
    snapshots = []
    for step in (
        ("1;a;SP", JAN),
        ("2;b;RS\n3;c;RS", FEB),
        ("", MAR, ["bronze", "silver"]),
    ):
        refresh_from(*step)
        snapshots.append(read_table_contents(warehouse))
    reopened_warehouse = FolderWarehouse(
        spark.newSession(), warehouse.root, warehouse.prefix
    )
    assert rollback_last_refresh(reopened_warehouse, MUNICIPIOS) == list(TABLES[:2])
    assert read_table_contents(reopened_warehouse) == snapshots[1]
    refresh_from("4;d;BA", MAR)
    for expected in (snapshots[1], snapshots[0], [to_multiset([])] * 3):
        rollback_last_refresh(reopened_warehouse, MUNICIPIOS)
        assert read_table_contents(reopened_warehouse) == expected
    with pytest.raises(LookupError):
        rollback_last_refresh(reopened_warehouse, MUNICIPIOS)


def test_rollback_restores_data_written_by_other_jobs(
    spark, warehouse, refresh_from, monkeypatch
):
    refresh_from("1;a;SP", JAN)
    write_bronze_load(
        warehouse, MUNICIPIOS, make_df(spark, "municipios_raw", [("2", "b", "RS")]), FEB
    )
    catch_up(warehouse, MUNICIPIOS)
    before = read_table_contents(warehouse)
    assert before[2] == to_multiset([(1, JAN, "SP"), (1, FEB, "RS")])

    refresh_from("3;c;BA", MAR)
    for table in TABLES:
        warehouse.reclaim(table)
    monkeypatch.setattr(cli, "open_warehouse", lambda *_: warehouse)
    cli.main(["undo", "--log-level=error"])
    assert read_table_contents(warehouse) == before
    versions = VersionedTable(warehouse, MUNICIPIOS.gold_table).versions
    assert [version.operation for version in versions] == [
        "replace",
        "found",
        "replace",
        "rollback",
    ]
    catch_up(warehouse, MUNICIPIOS)
    assert read_table_contents(warehouse) == before


def test_dataset_from_definitions_file_works_with_every_command(
    warehouse, tmp_path, monkeypatch, capsys
):
    (tmp_path / "schools.json").write_text(
        """[{"name": "schools", "columns": ["id", "town"], "required": ["id"],
             "types": {"id": "int"}, "text_columns": ["town"], "summary_keys": ["town"],
             "fault_rule": "town IS NULL", "bronze_table": "bronze.schools",
             "silver_table": "silver.schools", "gold_table": "gold.schools"}]"""
    )
    (tmp_path / "landing").mkdir()
    monkeypatch.setattr(cli, "open_warehouse", lambda *_: warehouse)

    def run_and_read_gold(*args: str):
        cli.main(
            [*args, f"--definitions={tmp_path / 'schools.json'}", "--log-level=error"]
        )
        return to_multiset(warehouse.read("gold.schools"))

    def run_quality_gate(town: str | None):
        schema = "id string, town string, ingestion_date date"
        df = make_df(warehouse.spark, schema, [("9", town, MAR)])
        warehouse.publish(df, "bronze.offered")
        return run_and_read_gold("gate", "bronze.offered")

    def run_stream(csv_text: str, day: date):
        (tmp_path / "landing" / f"{day}.csv").write_text(csv_text)
        path_args = [
            f"--landing={tmp_path / 'landing'}",
            f"--progress={tmp_path / 'progress'}",
        ]
        return run_and_read_gold("stream", "load", f"--run-date={day}", *path_args)

    assert run_stream("1;itu\n2;itu", JAN) == to_multiset([("ITU", 2, JAN)])
    assert run_stream("3;ita", FEB) == to_multiset([("ITU", 2, JAN), ("ITA", 1, FEB)])
    february_files = {
        path
        for path in warehouse.read("silver.schools").inputFiles()
        if str(FEB) in path
    }
    (tmp_path / "corrected.csv").write_text("1;itu")
    corrected = run_and_read_gold(
        "reload", f"--date={JAN}", f"--input={tmp_path / 'corrected.csv'}"
    )
    assert (
        corrected
        == to_multiset([("ITU", 1, JAN), ("ITA", 1, FEB)])
        == run_and_read_gold("catch-up")
    )
    assert february_files and february_files < set(
        warehouse.read("silver.schools").inputFiles()
    )
    assert run_quality_gate(None) == corrected
    assert (
        run_quality_gate("rio")
        == to_multiset([("RIO", 1, MAR)])
        == run_and_read_gold("status")
    )
    assert f"gold|1|{MAR}|1" in capsys.readouterr().out.replace(" ", "")
