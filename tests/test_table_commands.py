"""Tests for the CLI commands that maintain tables written by earlier jobs."""

import pytest

from smeltery import cli
from smeltery.datasets import MUNICIPIOS
from smeltery.plans import changes
from smeltery.plans.changes_sql import CDC_MERGE_SILVER_SQL
from smeltery.plans.register import silver_rows
from smeltery.sources.inputs import input_path, read_input
from smeltery.warehouse import VersionedTable
from tests.awkward import LOAD_DATES
from tests.support import assert_matches_sql, to_multiset, local_path

TABLE = "demo.municipios"


@pytest.fixture
def command(warehouse, monkeypatch):
    """Return a helper that runs a CLI command on `TABLE` in the test warehouse."""
    monkeypatch.setattr(cli, "open_warehouse", lambda *_: warehouse)
    return lambda name, *options: cli.main([name, TABLE, "--log-level=error", *options])


@pytest.fixture
def loads(spark, awkward_dir):
    return read_input(spark, awkward_dir, "municipios_loads")


def test_quality_gate_uses_cli_thresholds(warehouse, command, loads):
    warehouse.publish(loads, TABLE)
    command("gate", "--least-volume=0.85")
    accepted_df = warehouse.read(MUNICIPIOS.verdicts_table).where(
        "verdict = 'accepted'"
    )
    assert (
        sorted(row.ingestion_date for row in accepted_df.collect()) == LOAD_DATES[3:5]
    )
    assert to_multiset(warehouse.read(MUNICIPIOS.gold_table)) == to_multiset(
        [("MG", 17, LOAD_DATES[4])]
    )


def test_merge_applies_change_log(spark, warehouse, command, awkward_dir):
    raw_df = read_input(spark, awkward_dir, "municipios_raw")
    warehouse.publish(changes.build_initial_records(raw_df), TABLE)
    command("merge", f"--changes={input_path(awkward_dir, 'municipio_changes')}")
    assert_matches_sql(
        changes.read_current_records(warehouse, TABLE),
        CDC_MERGE_SILVER_SQL,
        awkward_dir,
    )


def test_reload_overwrites_partition_and_maintain_expires_older_partitions(
    warehouse, command, loads, tmp_path
):
    warehouse.publish(silver_rows(loads), TABLE, partition_by="ingestion_date")
    (tmp_path / "corrected.csv").write_text("7; ita ;sp")
    command("reload", f"--date={LOAD_DATES[-1]}", f"--input={tmp_path}")
    command("maintain", "--retention-days=29")
    assert to_multiset(warehouse.read(TABLE)) == to_multiset(
        [(7, "ITA", "SP", "SUDESTE", LOAD_DATES[-1])]
    )


def test_rollback_restores_version_and_leftovers_excludes_versioned_data(
    spark, warehouse, command, capsys
):
    warehouse.publish(spark.range(9), TABLE)
    (unversioned_dir,) = local_path(warehouse.home(TABLE).path).iterdir()
    for size in (1, 2):
        VersionedTable(warehouse, TABLE).commit(spark.range(size), f"size {size}")
    command("versions", "--roll-back-to=1")
    assert capsys.readouterr().out.splitlines()[1:] == [
        "2 replace size 2",
        "3 rollback size 1",
    ]
    assert warehouse.read(TABLE).count() == 1
    command("leftovers")
    assert list(map(local_path, capsys.readouterr().out.split())) == [unversioned_dir]


def test_folder_commands_reject_other_catalogs(spark):
    with pytest.raises(ValueError, match="own procedures"):
        cli.main(["versions", TABLE, "--catalog=elsewhere"])
