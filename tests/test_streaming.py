"""Tests for streaming jobs across restarts, crashes and arbitrary micro-batch boundaries."""

from datetime import date, datetime
from random import Random

import pyarrow.parquet as pq
import pytest

from smeltery.cli import main
from smeltery.datasets import MUNICIPIOS
from smeltery.plans.refresh_sql import GOLD_BY_STATE_SQL, SILVER_CLEAN_SQL
from smeltery.plans.register_sql import VALID_CHANGES
from smeltery.sources.inputs import INPUT_SCHEMAS
from smeltery.streaming import changes, changes_sql
from smeltery.streaming.landing import LandingZone
from smeltery.streaming.layers import start_bronze, start_silver_and_gold
from smeltery.streaming.runs import StreamRun, await_queries
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_df,
    local_path,
    read_rows,
    write_parquet,
)

INVALID_CHANGES_SQL = f"SELECT DISTINCT * FROM municipio_changes ANTI JOIN {VALID_CHANGES} USING (change_id)"


@pytest.fixture
def run(warehouse, tmp_path):
    return StreamRun(warehouse, str(tmp_path / "progress"), partitions=2)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def deliver(spark, landing, run):
    """Return a helper that writes rows to a new landing file and runs a job until caught up."""

    def land_and_run(job, table: str, rows) -> None:
        write_parquet(landing / f"{len(list(landing.iterdir()))}.parquet", table, rows)
        await_queries(
            job(LandingZone(str(landing)).read_rows(spark, INPUT_SCHEMAS[table]), run)
        )

    return land_and_run


def delete_last_checkpoint_commits(checkpoint_root) -> None:
    """Simulate a crash after a batch's output is written but before its checkpoint commit."""
    for commits_dir in checkpoint_root.glob("*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for entry in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            entry.unlink(missing_ok=True)


def make_change_event(
    change_id: int, op: str, municipio_id: str, day: int, name: str = "x"
) -> tuple:
    changed_at = datetime(2024, 1, day)
    return change_id, op, municipio_id, name, "SP", None, changed_at, changed_at


@pytest.mark.parametrize(
    ("job", "table", "outputs"),
    [
        (
            start_silver_and_gold,
            "municipios_loads",
            {
                MUNICIPIOS.silver_table: SILVER_CLEAN_SQL,
                MUNICIPIOS.gold_table: GOLD_BY_STATE_SQL,
            },
        ),
        (
            changes.start_change_log,
            "municipio_changes",
            {
                changes.CHANGE_LOG: changes_sql.STREAM_CHANGE_LOG_SQL,
                changes.QUARANTINED_CHANGES: INVALID_CHANGES_SQL,
            },
        ),
        (
            changes.start_daily_counts,
            "municipio_changes",
            {changes.DAILY_CHANGES: changes_sql.STREAM_DAILY_CHANGE_COUNTS_SQL},
        ),
    ],
    ids=["layers", "change_log", "daily_counts"],
)
def test_batch_replay_after_crash_is_idempotent(
    warehouse, awkward_dir, deliver, tmp_path, job, table, outputs
):
    rows = read_rows(awkward_dir, table)
    Random(2).shuffle(rows)
    for batch in (rows[:60], rows[60:]):
        deliver(job, table, batch)
        delete_last_checkpoint_commits(tmp_path / "progress")
    for output_table, sql in outputs.items():
        assert_matches_sql(warehouse.read(output_table), sql, awkward_dir)


def test_only_newer_change_restores_deleted_id(warehouse, deliver, tmp_path):
    def upsert_and_read(*rows) -> list[tuple]:
        deliver(changes.start_upserts, "municipio_changes", rows)
        return sorted(
            tuple(row[:2]) for row in changes.read_active_records(warehouse).collect()
        )

    assert upsert_and_read(
        make_change_event(1, "I", "7", 1), make_change_event(2, "I", "8", 1)
    ) == [(7, "X"), (8, "X")]
    assert upsert_and_read(make_change_event(4, "D", "007", 3)) == [(8, "X")]
    delete_last_checkpoint_commits(tmp_path / "progress")
    assert upsert_and_read(
        make_change_event(3, "U", "7", 2, "late"), make_change_event(1, "I", "7", 1)
    ) == [(8, "X")]
    assert upsert_and_read(make_change_event(5, "U", "7", 3, "back")) == [
        (7, "BACK"),
        (8, "X"),
    ]


def test_upsert_writes_only_batch_rows_until_compaction(warehouse, deliver):
    def upsert_and_count_written(changed_ids: range, day: int) -> int:
        files_before = (
            set(warehouse.read(changes.LATEST_CHANGES).inputFiles())
            if day > 1
            else set()
        )
        batch = [
            make_change_event(100 * day + n, "U", str(n), day) for n in changed_ids
        ]
        deliver(changes.start_upserts, "municipio_changes", batch)
        new_files = (
            set(warehouse.read(changes.LATEST_CHANGES).inputFiles()) - files_before
        )
        return sum(pq.read_metadata(local_path(path)).num_rows for path in new_files)

    batches = [range(40), range(3), range(40), range(40), range(1)]
    rows_written = [
        upsert_and_count_written(ids, day) for day, ids in enumerate(batches, start=1)
    ]
    assert rows_written == [40, 3, 40, 40, 40]
    assert warehouse.read(changes.LATEST_CHANGES).count() == 40
    days = [
        row.changed_at.day for row in changes.read_active_records(warehouse).collect()
    ]
    assert sorted(days) == [4] * 39 + [5]


def test_files_arriving_between_runs_are_ingested_exactly_once(
    spark, warehouse, landing, run, tmp_path
):
    manifest_df = make_df(
        spark, "feed_files", [(1, "a.csv", datetime(2024, 1, 9, 23), 2)]
    )
    manifest_date = date(2024, 1, 9)
    run_date = date(2024, 1, 15)

    def land_and_run(file_id: int, content: bytes) -> None:
        (landing / f"file_id={file_id}").mkdir()
        (landing / f"file_id={file_id}" / "municipios (1).csv").write_bytes(content)
        stream_df = LandingZone(str(landing)).read_feed(spark, MUNICIPIOS.columns)
        await_queries(start_bronze(stream_df, run, manifest_df, run_date=run_date))

    land_and_run(1, b"\xef\xbb\xbf1; a ;SP\r\n\r\n1; a ;SP\r\n")
    delete_last_checkpoint_commits(tmp_path / "progress")
    land_and_run(2, b'2;"b;c"')
    assert to_multiset(warehouse.read(MUNICIPIOS.bronze_table)) == to_multiset(
        [
            (1, "1", "a", "SP", manifest_date),
            (1, "1", "a", "SP", manifest_date),
            (2, "2", "b;c", None, run_date),
        ]
    )


def test_new_stream_rejects_table_with_existing_rows(spark, warehouse, deliver):
    warehouse.publish(spark.range(3), MUNICIPIOS.silver_table)
    with pytest.raises(ValueError, match="not written by the stream"):
        deliver(
            start_silver_and_gold,
            "municipios_loads",
            [("1", "a", "SP", date(2024, 1, 1))],
        )
    assert warehouse.read(MUNICIPIOS.silver_table).count() == 3


@pytest.mark.parametrize("table", [MUNICIPIOS.bronze_table, MUNICIPIOS.silver_table])
def test_resumed_stream_rejects_replaced_table(spark, warehouse, deliver, table):
    def start_job(stream_df, run):
        if table == MUNICIPIOS.silver_table:
            return start_silver_and_gold(stream_df, run)
        return start_bronze(stream_df.selectExpr("1L AS file_id", "*"), run)

    row = ("1", "a", "SP", date(2024, 1, 1))
    deliver(start_job, "municipios_loads", [row])
    warehouse.publish(warehouse.read(table).union(warehouse.read(table)), table)
    with pytest.raises(ValueError, match="not written by the stream"):
        deliver(start_job, "municipios_loads", [row])
    assert warehouse.read(table).count() == 2


def test_query_failure_stops_other_queries_and_preserves_session_config(
    spark, warehouse, landing, tmp_path
):
    def fail_batch(_batch_df):
        raise OSError("the table is unreachable")

    write_parquet(landing / "0.parquet", "municipios_raw", [("1", "a", "SP")])
    stream_df = LandingZone(str(landing)).read_rows(
        spark, INPUT_SCHEMAS["municipios_raw"]
    )
    interval_run = StreamRun(
        warehouse, str(tmp_path / "progress"), interval="1 second", partitions=3
    )
    conf_before = spark.conf.getAll
    with pytest.raises(Exception, match="the table is unreachable"):
        await_queries(
            [
                interval_run.append_to("demo.sound", stream_df),
                interval_run.update("demo.broken", stream_df, fail_batch),
            ]
        )
    assert not spark.streams.active
    assert spark.conf.getAll == conf_before


def test_stream_runs_from_cli(spark, landing, tmp_path):
    (landing / "bundle.csv").write_text("5;1;Ita;SP\n6;2;Itu\n")
    path_args = [f"--landing={landing}", f"--progress={tmp_path / 'progress'}"]
    main(["stream", "bronze", "--bundles", "--run-date=2024-03-01", *path_args])
    run_date = date(2024, 3, 1)
    expected = [(5, "1", "Ita", "SP", run_date), (6, "2", "Itu", None, run_date)]
    assert to_multiset(spark.table(MUNICIPIOS.bronze_table)) == to_multiset(expected)
