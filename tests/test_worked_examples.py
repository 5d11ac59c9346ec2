"""Tests for each job's schema and rows against hand-computed results on a small synthetic dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from smeltery.jobs import JOBS
from smeltery.plans.register import PLACEHOLDER_ID
from tests.support import to_multiset, write_tables

JAN, FEB, MAR = (date(2023, month, 1) for month in (1, 2, 3))


def at(month: int, day: int) -> datetime:
    return datetime(2024, month, day)


def make_change_event(
    change_id, op, municipio_id, name, state, changed_at, successor=None, published=None
):
    return (
        change_id,
        op,
        municipio_id,
        name,
        state,
        successor,
        changed_at,
        published or changed_at,
    )


LOADS = {
    JAN: [("1", " a ", "sp"), ("01", "A", "SP"), ("2", "B", "RS"), (None, "N", "SP")],
    FEB: [("1", "A", "MG"), ("3", "C", None), ("3", "D", None), ("x", "", "ZZ")],
    MAR: [("1", "A", "MG"), ("2", "B", "RS"), ("9999999", "São-Ju", "SP")],
}
FILES = {
    1: ["﻿id;name;uf", "1;A;SP", ""],
    2: ["1,A,SP"],
    3: ["1,A,SP"],
    4: ["2;B;RS;", "3;�;RS", "4;D;RS"],
}
TABLES = {
    "municipios_loads": [
        (*row, load_date) for load_date, rows in LOADS.items() for row in rows
    ],
    "municipios_raw": [
        *[
            ("1", "Itu", "SP"),
            ("2", "Itu", "SP"),
            ("2", "Ita", "sp"),
            ("4", "Itu", "RS"),
        ],
        *[("5", "Sao Ju", "SP"), ("x", "Q", None), (None, "Iut", "SP")],
    ],
    "municipio_changes": [
        make_change_event(1, "U", "1", "Itu", "MG", at(1, 5), published=at(1, 9)),
        *[make_change_event(2, "U", "1", "itu", "mg", at(1, 6))] * 2,
        make_change_event(3, "D", "2", None, None, at(1, 7), successor="4"),
        make_change_event(4, "D", "4", None, None, at(3, 1), successor="5"),
        make_change_event(5, "I", "5", "Novo", "BA", at(3, 2)),
        make_change_event(6, "D", "8", None, None, at(3, 2), successor="8"),
        make_change_event(7, "X", "1", "Bad", "AC", at(5, 1)),
        make_change_event(8, "I", "2", "Volta", "SP", at(1, 1)),
    ],
    "feed_lines": [
        (file_id, *line)
        for file_id, lines in FILES.items()
        for line in enumerate(lines, start=1)
    ],
    "feed_files": [
        *[(1, "a", at(1, 10), 3), (2, "b", at(1, 15), 2)],
        *[(3, "c", at(1, 2), None), (5, "e", at(1, 2), 1)],
    ],
    "distritos_raw": [
        (distrito_id, "d", parent_id, population, area, None)
        for distrito_id, parent_id, population, area in [
            *[
                ("10", "1", "100", "1,5"),
                ("10", "1", "90", "9"),
                ("11", "3", "5", None),
            ],
            *[
                ("12", None, "1", "1"),
                ("13", "9999999", "1", "1"),
                ("14", "77", "1", "1"),
            ],
            ("15", "2", "-1", "x"),
        ]
    ],
    "zone_rules": [(2, "wide", ["SP", "RS"]), (1, "south", ["RS", "sp", None])],
}

EXPECTED_GOLD_ROWS = [
    ("SP", 3, MAR),
    (None, 2, FEB),
    ("MG", 2, MAR),
    ("RS", 2, MAR),
    ("ZZ", 1, FEB),
]
GOLD_SCHEMA = "state string, municipality_count bigint, reference_ingestion_date date"
RECORD_SCHEMA = "municipio_id int, municipio_name string, state string"
QUALITY_RULES = (
    "missing_id",
    "bad_id",
    "placeholder_id",
    "missing_name",
    "unknown_state",
    "repeated_id",
)
RULE_FAILURE_COUNTS = {
    JAN: (1, 0, 0, 0, 0, 1),
    FEB: (0, 1, 0, 1, 3, 1),
    MAR: (0, 0, 1, 0, 0, 0),
}

EXAMPLES = {
    "gold_by_state": (GOLD_SCHEMA, EXPECTED_GOLD_ROWS),
    "refresh_new_loads": (GOLD_SCHEMA, EXPECTED_GOLD_ROWS),
    "load_diff": (
        "ingestion_date date, municipio_id int, op string, old_name string, old_state string, "
        "new_name string, new_state string",
        [
            (FEB, 1, "U", "A", "SP", "A", "MG"),
            (FEB, 2, "D", "B", "RS", None, None),
            (FEB, 3, "I", None, None, "C", None),
            (MAR, 2, "I", None, None, "B", "RS"),
            (MAR, 3, "D", "C", None, None, None),
            (MAR, PLACEHOLDER_ID, "I", None, None, "SÃO-JU", "SP"),
        ],
    ),
    "load_version_history": (
        "municipio_id int, valid_from date, valid_to date, municipio_name string, state string, "
        "load_count int",
        [
            *[(1, JAN, FEB, "A", "SP", 1), (1, FEB, None, "A", "MG", 2)],
            *[(2, JAN, FEB, "B", "RS", 1), (2, MAR, None, "B", "RS", 1)],
            *[
                (3, FEB, MAR, "C", None, 1),
                (PLACEHOLDER_ID, MAR, None, "SÃO-JU", "SP", 1),
            ],
        ],
    ),
    "silver_latest_records": (
        f"{RECORD_SCHEMA}, region string, first_seen date, last_seen date, row_count bigint",
        [
            (1, "A", "MG", "SUDESTE", JAN, MAR, 4),
            (2, "B", "RS", "SUL", JAN, MAR, 2),
            (3, "C", None, "UNKNOWN", FEB, FEB, 2),
            (PLACEHOLDER_ID, "SÃO-JU", "SP", "SUDESTE", MAR, MAR, 1),
        ],
    ),
    "gold_backfill_by_load": (
        "ingestion_date date, state string, municipality_count bigint, previous_count bigint, "
        "state_rank int",
        [
            *[(JAN, "SP", 2, None, 1), (JAN, "RS", 1, None, 2), (FEB, None, 2, 0, 1)],
            *[(FEB, "MG", 1, 0, 2), (FEB, "ZZ", 1, 0, 3), (FEB, "RS", 0, 1, 4)],
            *[(FEB, "SP", 0, 2, 5), (MAR, "MG", 1, 1, 1), (MAR, "RS", 1, 0, 2)],
            *[(MAR, "SP", 1, 0, 3), (MAR, None, 0, 2, 4), (MAR, "ZZ", 0, 1, 5)],
        ],
    ),
    "conflicting_ids": (
        "ingestion_date date, municipio_id int, row_count bigint, record_variants bigint, "
        "name_variants bigint, state_variants bigint",
        [(FEB, 3, 2, 2, 2, 1)],
    ),
    "silver_strict": (
        "ingestion_date date, status string, bad_ids bigint, rows_written bigint, silver_date date",
        [
            (JAN, "succeeded", 0, 3, JAN),
            (FEB, "failed", 1, 0, JAN),
            (MAR, "succeeded", 0, 3, MAR),
        ],
    ),
    "quality_gate_publish": (
        "ingestion_date date, row_count bigint, faulty_rows bigint, verdict string, "
        "published_date date",
        [
            (JAN, 4, 1, "too_many_faults", None),
            (FEB, 4, 3, "too_many_faults", None),
            (MAR, 3, 0, "accepted", MAR),
        ],
    ),
    "layer_reconciliation": (
        "state string, bronze_rows bigint, dropped_rows bigint, silver_rows bigint, "
        "untyped_rows bigint, gold_count bigint, balanced boolean",
        [
            *[("SP", 4, 1, 3, 0, 3, True), ("ZZ", 1, 0, 1, 1, 1, True)],
            *[(state, 2, 0, 2, 0, 2, True) for state in ("RS", "MG", None)],
        ],
    ),
    "quality_report_by_load": (
        "ingestion_date date, rule_name string, checked_rows bigint, failed_rows bigint, "
        "failed_share double",
        [
            (
                load_date,
                rule,
                len(LOADS[load_date]),
                failed_rows,
                failed_rows / len(LOADS[load_date]),
            )
            for load_date, failure_counts in RULE_FAILURE_COUNTS.items()
            for rule, failed_rows in zip(QUALITY_RULES, failure_counts)
        ],
    ),
    "column_profile": (
        "ingestion_date date, column_name string, row_count bigint, null_rows bigint, "
        "blank_rows bigint, distinct_values bigint, min_length int, max_length int, "
        "top_value string, top_rows bigint",
        [
            (JAN, "municipio_id", 4, 1, 0, 3, 1, 2, "01", 1),
            (JAN, "municipio_name", 4, 0, 0, 4, 1, 3, " a ", 1),
            (JAN, "state", 4, 0, 0, 3, 2, 2, "SP", 2),
            (FEB, "municipio_id", 4, 0, 0, 3, 1, 1, "3", 2),
            (FEB, "municipio_name", 4, 0, 1, 4, 0, 1, "", 1),
            (FEB, "state", 4, 2, 0, 2, 2, 2, "MG", 1),
            (MAR, "municipio_id", 3, 0, 0, 3, 1, 7, "1", 1),
            (MAR, "municipio_name", 3, 0, 0, 3, 1, 6, "A", 1),
            (MAR, "state", 3, 0, 0, 3, 2, 2, "MG", 1),
        ],
    ),
    "recover_missing_ids": (
        "municipio_name string, state string, row_count bigint, candidates bigint, status string, "
        "municipio_id int",
        [
            *[
                ("N", "SP", 1, 0, "unmatched", None),
                ("", "ZZ", 1, 0, "unmatched", None),
            ],
            ("SÃO-JU", "SP", 1, 1, "matched", 5),
        ],
    ),
    "gold_region_rollup": (
        "rollup_level string, region string, state string, municipality_count bigint, "
        "distinct_ids bigint, parent_share double",
        [
            *[
                ("state", "SUDESTE", "SP", 4, 3, 1),
                ("region", "SUDESTE", None, 4, 3, 4 / 6),
            ],
            *[("state", "SUL", "RS", 1, 1, 1), ("region", "SUL", None, 1, 1, 1 / 6)],
            *[
                ("state", "UNKNOWN", None, 1, 0, 1),
                ("region", "UNKNOWN", None, 1, 0, 1 / 6),
            ],
            ("total", None, None, 6, 4, 1),
        ],
    ),
    "classify_by_rules": (
        f"{RECORD_SCHEMA}, zone string, rule_id bigint",
        [
            *[
                (*id_and_name, "SP", "wide", 2)
                for id_and_name in ((1, "ITU"), (2, "ITU"), (2, "ITA"))
            ],
            *[(5, "SAO JU", "SP", "wide", 2), (4, "ITU", "RS", "south", 1)],
            (None, "Q", None, "UNKNOWN", None),
        ],
    ),
    "shared_names": (
        "municipio_name string, state_count int, id_count bigint, states string",
        [("ITU", 2, 3, "RS,SP")],
    ),
    "near_duplicate_names": (
        "state string, name_a string, name_b string, rows_a bigint, rows_b bigint",
        [("SP", "ITA", "ITU", 1, 2), ("SP", "ITU", "IUT", 2, 1)],
    ),
    "duplicate_clusters": (
        "municipio_id int, cluster_id int, cluster_size bigint",
        [(1, 1, 2), (2, 1, 2), (4, 4, 1), (5, 5, 1)],
    ),
    "cdc_merge_silver": (
        f"{RECORD_SCHEMA}, region string, change_id bigint",
        [(1, "ITU", "MG", "SUDESTE", 2), (5, "NOVO", "BA", "NORDESTE", 5)],
    ),
    "stream_cdc_upsert": (
        f"{RECORD_SCHEMA}, region string, change_id bigint, changed_at timestamp_ntz",
        [
            (1, "ITU", "MG", "SUDESTE", 2, at(1, 6)),
            (5, "NOVO", "BA", "NORDESTE", 5, at(3, 2)),
        ],
    ),
    "cdc_update_gold": (
        "state string, count_before bigint, arrivals bigint, departures bigint, "
        "municipality_count bigint",
        [
            ("SP", 3, 0, 3, 0),
            ("RS", 1, 0, 1, 0),
            ("MG", 0, 1, 0, 1),
            ("BA", 0, 1, 0, 1),
        ],
    ),
    "cdc_version_history": (
        "municipio_id int, version_no int, municipio_name string, state string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz",
        [
            *[
                (1, 1, "ITU", "MG", at(1, 5), None),
                (5, 1, "NOVO", "BA", at(3, 2), None),
            ],
            (2, 1, "VOLTA", "SP", at(1, 1), at(1, 7)),
        ],
    ),
    "cdc_gold_at_month_ends": (
        "month_end date, state string, municipality_count bigint",
        [
            *[(date(2024, 1, 31), state, 1) for state in ("MG", "RS", "SP")],
            *[(date(2024, 2, 29), state, 1) for state in ("MG", "RS", "SP")],
            *[(date(2024, 3, 31), state, 1) for state in ("MG", "BA")],
        ],
    ),
    "cdc_sequence_audit": (
        "change_id bigint, finding string, municipio_id int",
        [
            *[(1, "out_of_order", 1), (5, "insert_of_existing", 5)],
            *[(6, "delete_of_missing", 8), (8, "insert_of_existing", 2)],
        ],
    ),
    "resolve_successor_ids": (
        "municipio_id int, outcome string, current_id int, hops int",
        [(2, "resolved", 5, 2), (4, "resolved", 5, 1), (8, "cycle", None, None)],
    ),
    "stream_daily_change_counts": (
        "change_date date, region string, inserts bigint, updates bigint, deletes bigint, "
        "late_changes bigint",
        [
            (date(2024, 1, 1), "SUDESTE", 1, 0, 0, 0),
            (date(2024, 1, 5), "SUDESTE", 0, 1, 0, 1),
            (date(2024, 1, 6), "SUDESTE", 0, 1, 0, 0),
            (date(2024, 3, 2), "NORDESTE", 1, 0, 0, 0),
            *[
                (date(2024, *month_day), "UNKNOWN", 0, 0, 1, 0)
                for month_day in ((1, 7), (3, 1), (3, 2))
            ],
        ],
    ),
    "feed_schema_check": (
        "file_id bigint, record_count bigint, usual_fields int, odd_records bigint, "
        "has_header boolean, has_bom boolean, verdict string",
        [
            *[(1, 2, 3, 0, True, True, "header"), (4, 3, 3, 1, False, False, "ok")],
            *[(file_id, 1, 1, 0, False, False, "wrong_layout") for file_id in (2, 3)],
        ],
    ),
    "delivery_reconciliation": (
        "file_id bigint, declared_lines bigint, received_lines bigint, status string, "
        "is_late boolean",
        [
            *[
                (1, 3, 3, "complete", False),
                (2, 2, 1, "short", True),
                (5, 1, 0, "missing", False),
            ],
            *[(3, None, 1, "undeclared", False), (4, None, 3, "unlisted", None)],
        ],
    ),
    "resent_files": (
        "file_id bigint, original_file_id bigint, is_resend boolean, line_count bigint",
        [(1, 1, False, 3), (2, 3, True, 1), (3, 3, False, 1), (4, 4, False, 3)],
    ),
    "quarantine_malformed_lines": (
        "file_id bigint, line_no bigint, reason string, field_count int, line string",
        [
            *[(1, 1, "header", 3, FILES[1][0]), (4, 2, "bad_encoding", 3, FILES[4][1])],
            *[(file_id, 1, "too_few_fields", 1, "1,A,SP") for file_id in (2, 3)],
            (4, 1, "too_many_fields", 4, "2;B;RS;"),
        ],
    ),
    "orphan_districts": (
        "distrito_id bigint, municipio_id int, reason string, last_seen date",
        [
            *[(11, 3, "no_longer_delivered", FEB), (12, None, "no_parent_id", None)],
            *[(13, PLACEHOLDER_ID, "placeholder", None), (14, 77, "never_seen", None)],
        ],
    ),
    "gold_districts_by_state": (
        "state string, municipality_count bigint, district_count bigint, population bigint, "
        "area_km2 decimal(22,2)",
        [("SP", 3, 2, 99, Decimal("1.5")), ("RS", 1, 0, 0, Decimal(0))],
    ),
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_schema_and_rows(spark, example_dir, name):
    expected_schema, expected_rows = EXAMPLES[name]
    result_df = JOBS[name](spark, example_dir)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(expected_schema).simpleString()
    )
    assert to_multiset(result_df) == to_multiset(expected_rows)


@pytest.mark.parametrize(
    "name", ["sort_summary", "gold_by_state", "stream_layers_to_gold"]
)
def test_gold_rows_are_sorted_by_count_desc_then_state_nulls_first(
    spark, example_dir, name
):
    assert (
        list(map(tuple, JOBS[name](spark, example_dir).collect())) == EXPECTED_GOLD_ROWS
    )
