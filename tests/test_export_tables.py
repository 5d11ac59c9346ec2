"""Tests for appending exports incrementally and consolidating them into one typed table."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from smeltery import cli
from smeltery.datasets import MUNICIPIOS
from smeltery.plans import exports
from smeltery.plans.exports import AppendRun, append_new_files, read_stored_cells
from smeltery.plans.register import KNOWN_STATES, PLACEHOLDER_ID
from smeltery.sources.inputs import input_path, read_input
from tests.brute_force import lenient_integer, parse_exports, standardize
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    to_multiset,
    append_failing_row,
    make_df,
    read_rows,
)

TABLE = "bronze.appended"


def files(spark, *contents: str):
    rows = [
        (
            export_id,
            f"sender {export_id % 2}",
            datetime(2024, 1, export_id),
            None,
            None,
            content.encode(),
        )
        for export_id, content in enumerate(contents, start=1)
    ]
    return make_df(spark, "export_files", rows)


def test_each_cell_is_stored_once_with_its_run_number(
    spark, warehouse, data_dir, monkeypatch
):
    export_files = read_input(spark, data_dir, "export_files")
    append_new_files(warehouse, TABLE, export_files.where("export_id % 3 = 0"))
    monkeypatch.setattr(cli, "open_warehouse", lambda *_: warehouse)
    path = input_path(data_dir, "export_files")
    cli.main(["append-exports", TABLE, f"--files={path}", "--log-level=error"])

    parsed = parse_exports(read_rows(data_dir, "export_files"))
    columns, expected = list(MUNICIPIOS.columns), []
    for export in sorted(parsed, key=lambda export: export.export_id % 3 != 0):
        columns += [name for name in export.columns or [] if name not in columns]
        run_no = 1 + (export.export_id % 3 != 0)
        expected += [
            (
                export.export_id,
                record_no,
                name,
                value.strip(" "),
                columns.index(name) + 1,
                run_no,
            )
            for record_no, record in enumerate(export.records, start=1)
            for name, value in record.items()
            if value is not None
        ]
    assert to_multiset(read_stored_cells(warehouse, TABLE)) == to_multiset(expected)


@pytest.mark.parametrize("kind", ["warehouse", "catalog"])
def test_append_reports_additions_without_rewriting_existing_files(
    spark, request, kind
):
    warehouse = request.getfixturevalue(kind)
    contents = ["uf\nSP", "uf\nSP", "Área;load_run_no\n1;x\n2"]
    assert append_new_files(warehouse, TABLE, files(spark)) == AppendRun(1, 0, 0, ())
    assert append_new_files(warehouse, TABLE, files(spark, contents[0])) == AppendRun(
        2, 1, 1, ("uf",)
    )
    existing_files = set(warehouse.read(TABLE).inputFiles())
    added_columns = ("área", "load_run_no")
    assert append_new_files(warehouse, TABLE, files(spark, *contents)) == AppendRun(
        3, 2, 3, added_columns
    )
    assert append_new_files(warehouse, TABLE, files(spark, *contents)) == AppendRun(
        4, 0, 0, ()
    )
    assert existing_files <= set(warehouse.read(TABLE).inputFiles())
    assert to_multiset(warehouse.read(TABLE).select("uf", "área")) == to_multiset(
        [("SP", None), ("SP", None), (None, "1"), (None, "2")]
    )
    assert (3, 1, "load_run_no", "x", 6, 3) in to_multiset(
        read_stored_cells(warehouse, TABLE)
    )


@pytest.mark.parametrize("stops_at", [TABLE, f"{TABLE}_files"])
def test_failed_run_does_not_lose_or_duplicate_records(
    spark, warehouse, monkeypatch, stops_at
):
    original_stage = warehouse.stage

    def stage_with_failure(df, table, partition_by=None):
        return original_stage(
            append_failing_row(df) if table == stops_at else df, table, partition_by
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(warehouse, "stage", stage_with_failure)
        append_new_files(warehouse, TABLE, files(spark, "uf\nSP"))
    append_new_files(warehouse, TABLE, files(spark, "uf\nSP", "state\nRS"))
    expected = [(1, 1, "uf", "SP", 4, 1), (2, 1, "state", "RS", 3, 1)]
    assert to_multiset(read_stored_cells(warehouse, TABLE)) == to_multiset(expected)


def test_missing_or_invalid_value_does_not_overwrite_older_valid_value(spark):
    header = (
        "municipio_id;municipio_name;state;population;area_km2;founded_on;is_capital"
    )
    header += ";register_no;notes\n"
    older = "007; Itu ;sp; 12.9 ;1,005;1900-02-28; TRUE ;9000000000; Old note \n9999999;x;SP\n8;;ZZ"
    # Synthetic invalid values, one per column.
    newer = "7;It�;ZZ;3000000000;1.234,5;1900-02-29;yes;x; \n8;a;RS;;;;false\n8;b;;1"
    result = exports.consolidate(files(spark, header + older, header + newer))
    assert [dtype for _, dtype in result.dtypes] == [
        *[
            "int",
            "string",
            "string",
            "string",
            "int",
            "decimal(12,2)",
            "date",
            "boolean",
        ],
        *["bigint", "string", "bigint"],
    ]
    retained_values = (
        12,
        Decimal("1.01"),
        date(1900, 2, 28),
        True,
        9_000_000_000,
        "Old note",
    )
    assert to_multiset(result) == to_multiset(
        [
            (7, "ITU", "SP", "SUDESTE", *retained_values, 2),
            (8, "B", "RS", "SUL", 1, None, None, False, None, None, 2),
        ]
    )


def test_consolidation_keeps_latest_valid_value_per_id(spark, data_dir):
    states = {}
    populations = {}
    senders = defaultdict(set)
    for export in parse_exports(read_rows(data_dir, "export_files")):
        for record in export.records:
            key = lenient_integer(record.get("municipio_id"))
            senders[key].add(export.sender)
            if (state := standardize(record.get("state"))) in KNOWN_STATES:
                states[key] = state
            if (population := lenient_integer(record.get("population"))) is not None:
                populations[key] = population
    result = exports.consolidate_exports(spark, data_dir)
    assert to_multiset(
        result.select("municipio_id", "state", "population", "sender_count")
    ) == to_multiset(
        (key, states.get(key), populations.get(key), len(senders[key]))
        for key in senders.keys() - {None, PLACEHOLDER_ID}
    )
