"""Tests for publishing, replacing and versioning tables, including failure handling."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc

from smeltery.sources.scratch import materialize, scratch_cleanup, scratch_folder
from smeltery.warehouse import (
    CatalogWarehouse,
    FolderWarehouse,
    StandaloneWarehouse,
    VersionedTable,
    open_warehouse,
)
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    to_multiset,
    append_failing_row,
    list_data_files,
    make_df,
    local_path,
    list_table_names,
)

TABLE = "demo.numbers"


def numbers(spark, num_rows: int):
    return spark.range(num_rows, numPartitions=2).withColumn(
        "part", (col("id") % 3).cast("int")
    )


def test_publish_creates_namespace_and_overwrites_rows(spark, warehouse):
    assert not warehouse.exists(TABLE)
    assert warehouse.publish(numbers(spark, 10), TABLE) == 10
    assert warehouse.publish(numbers(spark, 7), TABLE) == 7
    assert to_multiset(warehouse.read(TABLE)) == to_multiset(numbers(spark, 7))
    assert warehouse.properties(TABLE) == {"format-version": "2"}


def test_publish_returns_exact_row_count_for_sorted_and_empty_input(spark, warehouse):
    assert warehouse.publish(numbers(spark, 10).orderBy(desc("id")), TABLE) == 10
    assert warehouse.publish(numbers(spark, 0), TABLE) == 0
    assert warehouse.read(TABLE).dtypes == [("id", "bigint"), ("part", "int")]


def test_self_overwrite_with_new_schema_preserves_table_properties(spark, warehouse):
    warehouse.publish(numbers(spark, 3), TABLE, properties={"steward": "it's \\ us"})
    warehouse.publish(
        warehouse.read(TABLE).select(col("id").cast("string").alias("text")), TABLE
    )
    assert to_multiset(warehouse.read(TABLE)) == to_multiset([("0",), ("1",), ("2",)])
    assert warehouse.properties(TABLE) == {
        "format-version": "2",
        "steward": "it's \\ us",
    }
    assert list_table_names(warehouse, "demo") == {"numbers"}


def test_failed_write_preserves_table_and_leaves_no_partial_output(spark, warehouse):
    warehouse.publish(numbers(spark, 5), TABLE)
    table_dir = local_path(warehouse.home(TABLE).path)
    paths_before = set(table_dir.rglob("*"))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        warehouse.publish(
            append_failing_row(spark.range(3_000_000, numPartitions=3)), TABLE
        )
    assert to_multiset(warehouse.read(TABLE)) == to_multiset(numbers(spark, 5))
    assert list_table_names(warehouse, "demo") == {"numbers"}
    assert set(table_dir.rglob("*")) == paths_before


def test_failed_first_write_creates_no_table(spark, warehouse):
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        warehouse.publish(append_failing_row(numbers(spark, 5)), TABLE)
    assert not warehouse.exists(TABLE)


def test_failed_rename_restores_previous_table(spark, warehouse, monkeypatch):
    warehouse.publish(numbers(spark, 5), TABLE)
    run_sql = spark.sql

    def fail_on_staging_rename(statement):
        if "_new_" in statement and "RENAME" in statement:
            raise OSError("the catalog is unreachable")
        return run_sql(statement)

    monkeypatch.setattr(spark, "sql", fail_on_staging_rename)
    with pytest.raises(OSError):
        warehouse.publish(spark.range(2), TABLE)
    assert to_multiset(warehouse.read(TABLE)) == to_multiset(numbers(spark, 5))
    assert list_table_names(warehouse, "demo") == {"numbers"}


def test_reader_keeps_snapshot_after_overwrite(spark, warehouse):
    snapshot_df = warehouse.publish_and_read(numbers(spark, 5), TABLE)
    warehouse.publish(numbers(spark, 9), TABLE)
    assert snapshot_df.count() == 5


def test_reclaim_deletes_only_superseded_files_from_current_run(spark, warehouse):
    warehouse.publish(numbers(spark, 1), TABLE)
    previous_run_files = list_data_files(warehouse, TABLE)
    reopened_warehouse = FolderWarehouse(spark, warehouse.root, warehouse.prefix)
    reopened_warehouse.publish(numbers(spark, 2), TABLE)
    reopened_warehouse.publish(numbers(spark, 3), TABLE)
    reopened_warehouse.reclaim(TABLE)
    active_files = set(map(local_path, reopened_warehouse.read(TABLE).inputFiles()))
    assert list_data_files(warehouse, TABLE) == previous_run_files | active_files


def test_replacing_table_preserves_attached_data(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "it's 100% mine")
    numbers(spark, 4).write.parquet(source_path)
    warehouse.attach(TABLE, source_path, numbers(spark, 0).schema)
    assert warehouse.read(TABLE).count() == 4
    warehouse.publish(spark.range(1), TABLE)
    warehouse.reclaim(TABLE)
    assert spark.read.parquet(source_path).count() == 4


def test_supports_root_path_with_spaces(spark, warehouse, tmp_path):
    custom_warehouse = FolderWarehouse(
        spark, str(tmp_path / "my tables"), warehouse.prefix
    )
    custom_warehouse.publish(numbers(spark, 4), TABLE)
    assert custom_warehouse.read(TABLE).count() == 4
    assert [entry.name for entry in tmp_path.iterdir()] == ["my tables"]


def test_publish_rejects_redefining_managed_table_to_avoid_data_loss(spark, warehouse):
    warehouse.home(TABLE)
    numbers(spark, 4).write.saveAsTable(warehouse.qualified(TABLE))
    with pytest.raises(ValueError, match="external"):
        warehouse.publish(spark.range(1), TABLE)
    assert to_multiset(warehouse.read(TABLE)) == to_multiset(numbers(spark, 4))


def test_replace_partitions_overwrites_adds_and_clears_only_target_partitions(
    spark, warehouse
):
    warehouse.publish(numbers(spark, 6), TABLE, partition_by="part")
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in list_data_files(warehouse, TABLE)
    }
    replacement_df = make_df(spark, "id bigint, part int", [(10, 1), (70, 7)])
    assert warehouse.replace_partitions(replacement_df, TABLE, "part", [1, 2, 7]) == 2
    assert to_multiset(warehouse.read(TABLE)) == to_multiset(
        [(0, 0), (3, 0), (10, 1), (70, 7)]
    )
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, warehouse):
    warehouse.publish(numbers(spark, 6), TABLE, partition_by="part")
    with pytest.raises(ValueError, match="outside"):
        warehouse.replace_partitions(numbers(spark, 2), TABLE, "part", [0])
    assert to_multiset(warehouse.read(TABLE)) == to_multiset(numbers(spark, 6))


def test_publish_in_turn_commits_values_sequentially(spark, warehouse):
    commits = warehouse.publish_in_turn(numbers(spark, 7), TABLE, "part", [2, 5, 0])
    snapshots = [
        (count, sorted(row.id for row in warehouse.read(TABLE).collect()))
        for count in commits
    ]
    assert snapshots == [(2, [2, 5]), (0, []), (3, [0, 3, 6])]


def test_append_matches_columns_by_name_and_evolves_schema(spark, warehouse):
    warehouse.publish(make_df(spark, "a string, b string", [("a1", "b1")]), TABLE)
    assert (
        warehouse.append(make_df(spark, "c string, a string", [("c2", "a2")]), TABLE)
        == 1
    )
    assert to_multiset(warehouse.read(TABLE)) == to_multiset(
        [("a1", "b1", None), ("a2", None, "c2")]
    )


def test_time_travel_and_rollback_work_without_catalog_entry(spark, warehouse):
    table = VersionedTable(warehouse, TABLE)
    table.commit(numbers(spark, 3), "first")
    table.commit(make_df(spark, "day date", [(date(2024, 1, 1),)]), "second")
    spark.sql(f"DROP TABLE {warehouse.qualified(TABLE)}")
    files_before = list_data_files(warehouse, TABLE)

    reopened_warehouse = FolderWarehouse(
        spark.newSession(), warehouse.root, warehouse.prefix
    )
    reopened_table = VersionedTable(reopened_warehouse, TABLE)
    restored = reopened_table.roll_back_to(1)
    assert (restored.number, restored.operation, restored.label) == (
        3,
        "rollback",
        "first",
    )
    assert (
        to_multiset(reopened_warehouse.read(TABLE))
        == to_multiset(reopened_table.read(1))
        == to_multiset(numbers(spark, 3))
    )
    assert to_multiset(reopened_table.read(2)) == to_multiset([(date(2024, 1, 1),)])
    assert list_data_files(warehouse, TABLE) == files_before
    with pytest.raises(LookupError):
        reopened_table.read(4)


def test_concurrent_writers_cannot_commit_same_version(spark, warehouse):
    first_writer = VersionedTable(warehouse, TABLE)
    second_writer = VersionedTable(warehouse, TABLE)
    first_writer.commit(numbers(spark, 3))
    with pytest.raises(OSError):
        second_writer.commit(numbers(spark, 5))
    assert warehouse.read(TABLE).count() == 3


def test_tables_persist_across_sessions_without_metastore(spark, warehouse, tmp_path):
    def reopen_warehouse():
        spark.sql(f"DROP TABLE IF EXISTS {warehouse.qualified(TABLE)}")
        return StandaloneWarehouse(
            spark, str(tmp_path / "our tables"), warehouse.prefix
        )

    reopen_warehouse().publish(spark.range(2), TABLE, properties={"steward": "it's us"})
    reopen_warehouse().append(numbers(spark, 1), TABLE)
    assert to_multiset(reopen_warehouse().read(TABLE)) == to_multiset(
        [(0, None), (1, None), (0, 0)]
    )

    reopen_warehouse().publish(numbers(spark, 6), TABLE, partition_by="part")
    reopen_warehouse().replace_partitions(numbers(spark, 1), TABLE, "part", [0, 1])
    assert to_multiset(reopen_warehouse().read(TABLE)) == to_multiset(
        [(0, 0), (2, 2), (5, 2)]
    )
    assert reopen_warehouse().properties(TABLE) == {
        "format-version": "2",
        "steward": "it's us",
    }


def test_leftovers_lists_unreferenced_directories(spark, warehouse):
    def list_data_dirs() -> set:
        return set(local_path(warehouse.home(TABLE).path).iterdir())

    warehouse.publish(numbers(spark, 6), TABLE)
    (replaced_dir,) = list_data_dirs()
    assert warehouse.leftovers(TABLE) == []
    warehouse.publish(numbers(spark, 6), TABLE, partition_by="part")
    (partitioned_dir,) = list_data_dirs() - {replaced_dir}
    assert list(map(local_path, warehouse.leftovers(TABLE))) == [replaced_dir]
    assert warehouse.leftovers(TABLE, keep=[str(replaced_dir)]) == []

    warehouse.replace_partitions(numbers(spark, 1), TABLE, "part", [0])
    warehouse.drop_partitions(TABLE, "part", [1])
    assert len(list_data_dirs()) == 3
    orphan_dirs = [replaced_dir, partitioned_dir / "part=0", partitioned_dir / "part=1"]
    assert sorted(map(local_path, warehouse.leftovers(TABLE))) == sorted(orphan_dirs)
    assert (
        warehouse.leftovers(TABLE, keep=[str(replaced_dir), f"{partitioned_dir}/"])
        == []
    )


@pytest.mark.parametrize("written", ["in_turn", "by_appends", "by_partitioned_appends"])
def test_every_data_file_is_either_active_or_orphaned(spark, warehouse, written):
    df = numbers(spark, 6)
    if written == "in_turn":
        list(warehouse.publish_in_turn(df, TABLE, "part", [0, 1, 2]))
    else:
        warehouse.create_if_missing(
            TABLE, df.schema, None if written == "by_appends" else "part"
        )
        warehouse.append(df, TABLE)
    orphan_dirs = map(local_path, warehouse.leftovers(TABLE))
    orphan_files = {
        path for directory in orphan_dirs for path in directory.rglob("*.parquet")
    }
    active_files = set(map(local_path, warehouse.read(TABLE).inputFiles()))
    assert (
        active_files
        and orphan_files == list_data_files(warehouse, TABLE) - active_files
    )
    assert bool(warehouse.leftovers(TABLE)) == (written == "in_turn")


def test_non_default_catalog_uses_iceberg(spark):
    assert isinstance(open_warehouse(spark), FolderWarehouse)
    catalog_warehouse = open_warehouse(spark, "main")
    assert (type(catalog_warehouse), catalog_warehouse.provider) == (
        CatalogWarehouse,
        "iceberg",
    )
    assert (
        catalog_warehouse.qualified("silver.municipios")
        == "`main`.`silver`.`municipios`"
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "step").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_cleanup_deletes_only_data_created_in_its_scope(spark):
    before_scope = materialize(spark.range(2))
    with pytest.raises(KeyError), scratch_cleanup(spark):
        in_scope = materialize(spark.range(3))
        assert in_scope.folder.exists()
        raise KeyError
    after_scope = materialize(spark.range(4))
    assert [
        result.folder.exists() for result in (before_scope, in_scope, after_scope)
    ] == [True, False, True]
    assert (
        local_path(after_scope.folder.path).parent
        == local_path(before_scope.folder.path).parent
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "step")
