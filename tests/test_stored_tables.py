"""Tests for the tables and files that jobs write, beyond the rows they return."""

import csv
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit

from smeltery.datasets import DISTRITOS, MUNICIPIOS
from smeltery.plans import changes, deliveries, gates, maintenance, quality
from smeltery.plans.changes_sql import CDC_MERGE_SILVER_SQL, CDC_UPDATE_GOLD_SQL
from smeltery.plans.gates_sql import QUALITY_GATE_PUBLISH_SQL
from smeltery.plans.names import repair_names
from smeltery.plans.refresh import bronze_ingest, districts_refresh
from smeltery.plans.register import records
from smeltery.settings import configured
from smeltery.sources.extracts import read_extract, write_extract
from smeltery.sources.folders import Folder
from smeltery.sources.inputs import read_input
from smeltery.warehouse import MergeCounts
from tests.awkward import LOAD_DATES, LOST, NAMES
from tests.brute_force import repair_name
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_matches_sql,
    to_multiset,
    append_failing_row,
    list_data_files,
    make_df,
    read_rows,
)

ARCHIVE_TABLE = "bronze.archive"


@pytest.fixture
def raw(spark, awkward_dir):
    return read_input(spark, awkward_dir, "municipios_raw")


@pytest.fixture
def loads(spark, awkward_dir):
    return read_input(spark, awkward_dir, "municipios_loads")


@pytest.fixture
def change_log(spark, awkward_dir):
    return read_input(spark, awkward_dir, "municipio_changes")


def test_extract_round_trips_and_is_sorted_across_files(spark, tmp_path):
    texts = [*NAMES, "two\nlines", "cr\r\nlf", '"', '""', "\\N", "#x", "\x00", "\t"]
    df = make_df(spark, "place int, text string", enumerate(texts * 3))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert write_extract(df, [asc("place")], str(tmp_path / "out")) == df.count()
    extract_df = read_extract(spark, str(tmp_path / "out"), df.schema)
    assert to_multiset(extract_df) == to_multiset(
        (position + 1, position, text) for position, text in df.collect()
    )

    files = sorted((tmp_path / "out").glob("*.csv"))
    row_numbers = []
    for path in files:
        with path.open(encoding="utf-8", newline="") as csv_file:
            row_numbers += [
                int(fields[0]) for fields in csv.reader(csv_file, delimiter=";")
            ]
    assert len(files) > 1
    assert row_numbers == list(range(1, df.count() + 1))


def test_extract_is_overwritten_only_by_successful_rerun(spark, tmp_path):
    path = str(tmp_path / "out")
    sort_order = [asc("id")]
    write_extract(spark.range(9), sort_order, path)
    write_extract(spark.range(2), sort_order, path)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        write_extract(append_failing_row(spark.range(5)), sort_order, path)
    assert to_multiset(read_extract(spark, path, spark.range(0).schema)) == to_multiset(
        [(1, 0), (2, 1)]
    )


def test_extract_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            write_extract(spark.range(2), [asc("id")], str(path))
    assert list(tmp_path.iterdir()) == [notes]


def test_extract_is_rolled_back_when_final_move_fails(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "out")
    sort_order = [asc("id")]
    original_move_to = Folder.move_to
    write_extract(spark.range(1), sort_order, path)

    def fail_move_from_staging(folder, target):
        if "/_draft" in folder.path and target.path == path:
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_move_to(folder, target)

    monkeypatch.setattr(Folder, "move_to", fail_move_from_staging)
    with pytest.raises(OSError, match=INJECTED_FAILURE_MESSAGE):
        write_extract(spark.range(5), sort_order, path)
    assert to_multiset(read_extract(spark, path, spark.range(0).schema)) == to_multiset(
        [(1, 0)]
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]


def test_every_record_is_either_in_bronze_or_in_quarantine(spark, warehouse, data_dir):
    quarantined_df = deliveries.quarantine_malformed_lines(spark, data_dir, warehouse)
    accepted_df = warehouse.read(MUNICIPIOS.bronze_table)
    all_records_df = bronze_ingest(spark, data_dir)
    assert accepted_df.count() + quarantined_df.count() == all_records_df.count()
    assert not to_multiset(accepted_df) - to_multiset(all_records_df)


def test_every_row_is_either_in_silver_or_in_quarantine(spark, warehouse, sample_dir):
    quarantined_df = quality.silver_quarantine(spark, sample_dir, warehouse)
    silver_df = warehouse.read(MUNICIPIOS.silver_table)
    assert silver_df.count() + quarantined_df.count() == len(
        read_rows(sample_dir, "municipios_raw")
    )
    assert (
        silver_df.distinct().count()
        == silver_df.select("municipio_id").dropna().distinct().count()
    )
    assert silver_df.where(
        "region = 'UNKNOWN' OR municipio_name != upper(municipio_name)"
    ).isEmpty()


def test_reconciliation_detects_row_count_mismatch_between_layers(spark):
    bronze_df = make_df(
        spark, "municipio_id string, state string", [("1", " sp"), ("2", None)]
    )
    silver_df = make_df(spark, "municipio_id int, state string", [(2, None)])
    gold_df = make_df(
        spark, "state string, municipality_count bigint", [(None, 1), ("RS", 4)]
    )
    assert to_multiset(
        quality.reconcile_layers(bronze_df, silver_df, gold_df)
    ) == to_multiset(
        [
            ("SP", 1, 0, 0, 0, 0, False),
            (None, 1, 0, 1, 0, 1, True),
            ("RS", 0, 0, 0, 0, 4, False),
        ]
    )


def test_quality_gates_publish_latest_passing_load(spark, warehouse, awkward_dir):
    clean_load_date, small_clean_load_date = LOAD_DATES[3:5]
    gates.quality_gate_publish(spark, awkward_dir, warehouse)
    assert to_multiset(warehouse.read(MUNICIPIOS.gold_table)) == to_multiset(
        [("MG", 20, clean_load_date)]
    )
    assert to_multiset(
        warehouse.read(MUNICIPIOS.silver_table).select("ingestion_date")
    ) == {(clean_load_date,): 20}
    gates.silver_strict(spark, awkward_dir, warehouse)
    silver_df = warehouse.read(MUNICIPIOS.silver_table)
    assert to_multiset(silver_df.select("ingestion_date")) == {
        (small_clean_load_date,): 17
    }


def test_quality_gate_resumes_after_last_audited_load(warehouse, awkward_dir, loads):
    gate = gates.QualityGate()
    clean_load_date = LOAD_DATES[3]
    gates.publish_with_quality_gate(
        warehouse, loads.where(col("ingestion_date") <= clean_load_date), gate
    )
    silver_files = list_data_files(warehouse, MUNICIPIOS.silver_table)
    for input_df in (loads.where(col("ingestion_date") > clean_load_date), loads):
        verdicts_df = gates.publish_with_quality_gate(warehouse, input_df, gate)
        assert_matches_sql(verdicts_df, QUALITY_GATE_PUBLISH_SQL, awkward_dir)
    assert list_data_files(warehouse, MUNICIPIOS.silver_table) == silver_files


def test_quality_gate_thresholds_are_inclusive():
    gate = gates.QualityGate()
    assert gate.verdict(90, 9, 100) == "accepted"
    assert gate.verdict(89, 8, 100) == "too_few_rows"
    assert gate.verdict(89, 9, 100) == "too_many_faults"


def test_districts_gold_table_counts_silver_rows_by_municipality(
    spark, warehouse, awkward_dir
):
    silver_df = districts_refresh(spark, awkward_dir, warehouse)
    gold_df = warehouse.read(DISTRITOS.gold_table).select(
        "municipio_id", "district_count"
    )
    assert to_multiset(gold_df) == to_multiset(
        silver_df.groupBy("municipio_id").count()
    )


def test_every_raw_name_is_listed_with_its_repair(spark, data_dir):
    name_counts = to_multiset(
        row[1:2] for row in read_rows(data_dir, "municipios_raw") if row[1] is not None
    )
    assert to_multiset(repair_names(spark, data_dir)) == to_multiset(
        (name, repair_name(name), LOST in repair_name(name), row_count)
        for (name,), row_count in name_counts.items()
    )


def test_reload_date_is_idempotent_and_preserves_data_on_failure(
    spark, warehouse, awkward_dir, raw
):
    table = maintenance.SILVER_HISTORY
    latest_date = LOAD_DATES[-1]
    maintenance.reload_one_date(spark, awkward_dir, warehouse)
    initial_rows = to_multiset(warehouse.read(table))
    maintenance.reload_date(warehouse, table, raw, latest_date)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        maintenance.reload_date(warehouse, table, append_failing_row(raw), latest_date)
    assert to_multiset(warehouse.read(table)) == initial_rows
    assert (
        maintenance.reload_date(warehouse, table, raw.where("false"), latest_date) == 0
    )
    assert to_multiset(warehouse.read(table)) == {
        row: n for row, n in initial_rows.items() if latest_date not in row
    }


def test_maintenance_expires_old_loads_and_compacts_the_rest(warehouse, loads):
    warehouse.publish(
        loads.repartition(4), ARCHIVE_TABLE, partition_by="ingestion_date"
    )
    cutoff_date = LOAD_DATES[-1] - timedelta(days=90)
    report = maintenance.maintain_archive(warehouse, ARCHIVE_TABLE).collect()
    assert [row.outcome for row in report] == ["expired"] * 2 + ["kept"] * 4
    assert [row.files_after for row in report] == [0] * 2 + [1] * 4
    assert [row.rows_after for row in report] == [
        0,
        0,
        *(row.rows_before for row in report[2:]),
    ]
    assert to_multiset(warehouse.read(ARCHIVE_TABLE)) == to_multiset(
        loads.where(col("ingestion_date") >= cutoff_date)
    )

    files = list_data_files(warehouse, ARCHIVE_TABLE)
    assert len(files) == 4
    maintenance.maintain_archive(warehouse, ARCHIVE_TABLE)
    assert list_data_files(warehouse, ARCHIVE_TABLE) == files


def test_large_load_is_compacted_into_multiple_files(spark, warehouse):
    load_df = spark.range(80_000, numPartitions=16).withColumn(
        "ingestion_date", lit(LOAD_DATES[0])
    )
    warehouse.publish(load_df, ARCHIVE_TABLE, partition_by="ingestion_date")
    target_bytes = (
        sum(path.stat().st_size for path in list_data_files(warehouse, ARCHIVE_TABLE))
        // 3
        + 1
    )
    report = maintenance.maintain_archive(
        warehouse, ARCHIVE_TABLE, target_file_bytes=target_bytes
    ).first()
    assert (report.files_before, report.files_after, report.rows_after) == (
        16,
        3,
        80_000,
    )


def test_compaction_avoids_in_memory_sort(spark, warehouse, loads, monkeypatch):
    warehouse.publish(
        loads.repartition(4), ARCHIVE_TABLE, partition_by="ingestion_date"
    )
    original_stage = warehouse.stage
    plans = []
    original_conf = spark.conf.getAll

    def explain_and_stage(df, table, partition_by):
        explain_sql = (
            f"EXPLAIN INSERT INTO {warehouse.qualified(table)} SELECT * FROM {{rows}}"
        )
        plans.append(spark.sql(explain_sql, rows=df).first().plan)
        return original_stage(df, table, partition_by)

    monkeypatch.setattr(warehouse, "stage", explain_and_stage)
    maintenance.maintain_archive(warehouse, ARCHIVE_TABLE)
    [plan] = plans
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.getAll == original_conf


def test_interrupted_maintenance_does_not_lose_or_duplicate_rows(
    spark, warehouse, loads, monkeypatch
):
    warehouse.publish(
        loads.repartition(4), ARCHIVE_TABLE, partition_by="ingestion_date"
    )
    original_sql = spark.sql

    def fail_on_fourth_load(statement):
        if "SET LOCATION" in statement and str(LOAD_DATES[3]) in statement:
            raise OSError("the catalog is unreachable")
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", fail_on_fourth_load)
    with pytest.raises(OSError):
        maintenance.maintain_archive(warehouse, ARCHIVE_TABLE, retention_days=365)
    assert to_multiset(warehouse.read(ARCHIVE_TABLE)) == to_multiset(loads)


def test_merge_reports_row_counts_and_is_idempotent(
    warehouse, awkward_dir, raw, change_log
):
    table = changes.CURRENT_RECORDS
    initial_rows = warehouse.publish_and_read(
        changes.build_initial_records(raw), table
    ).collect()
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        changes.merge_changes(warehouse, table, append_failing_row(change_log))
    assert to_multiset(warehouse.read(table)) == to_multiset(initial_rows)

    merge_counts = changes.merge_changes(warehouse, table, change_log)
    initial_ids = {row.municipio_id for row in initial_rows}
    last_change_by_id = dict(
        changes.read_current_records(warehouse, table)[
            "municipio_id", "change_id"
        ].collect()
    )
    assert merge_counts == MergeCounts(
        inserted=len(last_change_by_id.keys() - initial_ids),
        updated=sum(
            last_change_by_id.get(municipio_id) is not None
            for municipio_id in initial_ids
        ),
        deleted=len(initial_ids - last_change_by_id.keys()),
    )
    assert changes.merge_changes(warehouse, table, change_log) == MergeCounts(0, 0, 0)
    assert_matches_sql(
        changes.read_current_records(warehouse, table),
        CDC_MERGE_SILVER_SQL,
        awkward_dir,
    )


@pytest.mark.parametrize("stops_at", [None, "moves", "members", "gold"])
def test_state_counts_apply_changes_exactly_once_after_failure_at_any_step(
    warehouse, awkward_dir, raw, change_log, monkeypatch, stops_at
):
    counts = changes.StateCounts(warehouse)
    counts.start(records(raw))
    if stops_at:
        original_publish = warehouse.publish

        def publish_with_failure(df, table, **options):
            should_fail = table == getattr(counts, stops_at)
            return original_publish(
                append_failing_row(df) if should_fail else df, table, **options
            )

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match=INJECTED_FAILURE_MESSAGE
        ):
            patch.setattr(warehouse, "publish", publish_with_failure)
            counts.apply(change_log.where("change_id < 500"))
    else:
        counts.apply(change_log)
    counts.apply(change_log)
    sql = f"""
    SELECT state, municipality_count FROM ({CDC_UPDATE_GOLD_SQL}) WHERE municipality_count > 0"""
    assert_matches_sql(warehouse.read(counts.gold), sql, awkward_dir)


def test_change_batches_can_be_applied_out_of_order(
    warehouse, awkward_dir, raw, change_log
):
    table = changes.CURRENT_RECORDS
    counts = changes.StateCounts(warehouse)
    changes.initialize_records_table(warehouse, table, raw)
    counts.start(records(raw))
    for month in (4, 1, 2):
        batch_df = change_log.where(F.month("changed_at") == month)
        changes.merge_changes(warehouse, table, batch_df)
        counts.apply(batch_df)
    assert_matches_sql(
        changes.read_current_records(warehouse, table),
        CDC_MERGE_SILVER_SQL,
        awkward_dir,
    )
    expected_df = (
        changes.read_current_records(warehouse, table).groupBy("state").count()
    )
    assert to_multiset(warehouse.read(counts.gold)) == to_multiset(expected_df)


def test_reinitialized_table_reapplies_older_changes(warehouse, raw, change_log):
    table = changes.CURRENT_RECORDS
    oldest_batch_df = change_log.where(F.month("changed_at") == 1)
    merge_counts = []
    for batch_df in (oldest_batch_df, change_log, oldest_batch_df):
        changes.initialize_records_table(warehouse, table, raw)
        merge_counts.append(changes.merge_changes(warehouse, table, batch_df))
    assert merge_counts[0] == merge_counts[2] != MergeCounts()


def test_merge_scans_change_log_once_and_commits_once(
    warehouse, raw, change_log, written_plans
):
    changes.initialize_records_table(warehouse, changes.CURRENT_RECORDS, raw)
    for _ in range(2):
        written_plans.clear()
        changes.merge_changes(warehouse, changes.CURRENT_RECORDS, change_log)
        [plan] = written_plans
        assert plan.count("municipio_changes.parquet") == 1
