"""Tests for exports with a header row, checked against Python's csv module."""

from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from smeltery.datasets import MUNICIPIOS
from smeltery.plans import schemas
from smeltery.warehouse import ddl
from tests.brute_force import narrowest_type, parse_exports
from tests.support import to_multiset, list_data_files, make_df, read_rows


@pytest.fixture
def exports(data_dir):
    return parse_exports(read_rows(data_dir, "export_files"))


def make_export_file_df(spark, content: bytes):
    return make_df(
        spark, "export_files", [(1, "a", datetime(2024, 1, 1), None, None, content)]
    )


def test_records_are_mapped_to_bronze_by_column_name(spark, data_dir, exports):
    expected = [
        (
            export.export_id,
            record_no,
            *(
                record.get(name) and record[name].strip(" ")
                for name in MUNICIPIOS.columns
            ),
            export.exported_at.date(),
        )
        for export in exports
        for record_no, record in enumerate(export.records, start=1)
    ]
    assert to_multiset(schemas.ingest_headed_exports(spark, data_dir)) == to_multiset(
        expected
    )


def test_schema_evolution_adds_all_columns_in_order(spark, data_dir, exports):
    added_by = dict.fromkeys(MUNICIPIOS.columns)
    for export in exports:
        for name in export.columns or []:
            added_by.setdefault(name, export.export_id)
    records = [record for export in exports for record in export.records]
    expected = []
    for column_no, (name, export_id) in enumerate(added_by.items(), start=1):
        file_count = sum(name in (export.columns or []) for export in exports)
        non_null_count = sum(record.get(name) is not None for record in records)
        expected.append(
            (
                name,
                column_no,
                export_id,
                file_count,
                non_null_count,
                len(records) - non_null_count,
            )
        )
    assert to_multiset(schemas.evolve_bronze_schema(spark, data_dir)) == to_multiset(
        expected
    )


def test_adding_columns_does_not_rewrite_existing_files(spark, warehouse):
    table = schemas.EVOLVING_BRONZE
    schemas.append_exports(warehouse, table, make_export_file_df(spark, b"state\nSP"))
    existing_files = list_data_files(warehouse, table)
    schemas.append_exports(
        warehouse, table, make_export_file_df(spark, b"UF;state\nRJ")
    )
    assert to_multiset(warehouse.read(table)) == to_multiset(
        [(None, None, "SP", None), (None, None, None, "RJ")]
    )
    assert all("uf" not in pq.read_schema(path).names for path in existing_files)


def test_rebuilding_evolving_table_resets_schema_and_rows(spark, warehouse):
    table = schemas.EVOLVING_BRONZE
    schemas.load_evolving_table(
        warehouse, table, [make_export_file_df(spark, b"uf\nSP")]
    )
    schemas.load_evolving_table(
        warehouse, table, [make_export_file_df(spark, b";\nnameless;fields")]
    )
    assert to_multiset(warehouse.read(table)) == to_multiset([(None, None, None)])


def test_columns_are_selectable_by_reported_name(spark, warehouse):
    names = ["pos_x", "área", "data de criação", "a.b", "it's (`x`), 100%", "straße"]
    content = f"{';'.join(names)}\n{';'.join(names)}".encode()
    report = schemas.load_evolving_table(
        warehouse, "bronze.odd", [make_export_file_df(spark, content)]
    )
    assert [row.column_name for row in report.orderBy("column_no").collect()][
        3:
    ] == names
    assert (
        list(warehouse.read("bronze.odd").select(*map(ddl.identifier, names)).first())
        == names
    )


def test_catalog_unsafe_names_map_to_distinct_columns(spark, warehouse):
    names = ["i", "ı", "µ", "μ", "${x}", "a\tb", "%c4%b1", "load_run_no"]
    content = f"{';'.join(names)}\n{';'.join(names)}".encode()
    schemas.load_evolving_table(
        warehouse, "bronze.odd", [make_export_file_df(spark, content)]
    )
    stored = warehouse.read("bronze.odd")
    assert (
        list(map(schemas.header_name, stored.columns[3:]))
        == list(stored.first()[3:])
        == names
    )


def test_list_columns_handles_very_wide_headers(spark):
    header = ";".join(f"c{i}" for i in range(10_500))
    assert (
        len(schemas.list_columns(make_export_file_df(spark, header.encode()))) == 10_500
    )


def test_schema_drift_is_reported_between_consecutive_files_per_sender(
    spark, data_dir, exports, either_scale
):
    def get_position(columns, name):
        return columns.index(name) + 1 if name in columns else None

    expected, latest = [], {}
    for export in (candidate for candidate in exports if candidate.columns is not None):
        previous, latest[export.sender] = latest.get(export.sender, export), export
        old, new = previous.columns, export.columns
        common_old = [x for x in old if x in new]
        common_new = [x for x in new if x in old]
        for name in {*old, *new}:
            change = (
                "added"
                if name not in old
                else "removed" if name not in new else "moved"
            )
            if change != "moved" or get_position(common_old, name) != get_position(
                common_new, name
            ):
                drift_key = (export.export_id, name, export.sender, previous.export_id)
                expected.append(
                    (
                        *drift_key,
                        change,
                        get_position(old, name),
                        get_position(new, name),
                    )
                )
    assert to_multiset(schemas.schema_drift_report(spark, data_dir)) == to_multiset(
        expected
    )


def test_types_are_inferred_from_all_values(spark, data_dir, exports):
    values = defaultdict(list)
    for export in exports:
        for name in export.columns or []:
            trimmed = ((record[name] or "").strip(" ") for record in export.records)
            values[export.sender, name] += filter(None, trimmed)
    expected = [
        (*key, narrowest_type(observed), len(observed))
        for key, observed in values.items()
    ]
    assert to_multiset(schemas.infer_column_types(spark, data_dir)) == to_multiset(
        expected
    )
