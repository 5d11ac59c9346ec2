"""Tests for export-to-register agreement, change log reconciliation and drift between loads."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from smeltery.plans import monitoring
from smeltery.plans.register import PLACEHOLDER_ID
from smeltery.plans.register_sql import VALID_CHANGES, records
from smeltery.plans.renames import match_renamed_columns
from smeltery.plans.salvage import salvage_malformed_lines
from tests.brute_force import lenient_integer, parse_exports, standardize
from tests.support import to_multiset, make_df, read_rows, run_sql, write_tables

FINDINGS = ("unknown", "retired", "differing", "agreeing")

TIMELINE_SQL = f"""
SELECT municipio_id, changed_at, change_id, op, municipio_name, state FROM {VALID_CHANGES}
UNION ALL
SELECT municipio_id, TIMESTAMP '0001-01-01', 0, 'I', municipio_name, state
FROM {records("municipios_raw")}
ORDER BY changed_at, change_id"""


def test_records_are_compared_with_register_as_of_export_time(
    spark, data_dir, either_scale
):
    timelines = defaultdict(list)
    for municipio_id, changed_at, _, *event in run_sql(TIMELINE_SQL, data_dir)[1]:
        timelines[municipio_id].append((changed_at, event))

    def classify_record(municipio_id, exported_at, record) -> str:
        history = [
            event
            for changed_at, event in timelines[municipio_id]
            if changed_at <= exported_at
        ]
        if not history or history[-1][0] == "D":
            return "retired" if history else "unknown"
        register_values = zip(("municipio_name", "state"), history[-1][1:])
        is_match = all(
            standardize(record[name]) == value
            for name, value in register_values
            if name in record
        )
        return "agreeing" if is_match else "differing"

    column_mapping = {
        row[:2]: row.stands_for
        for row in match_renamed_columns(spark, data_dir).collect()
    }
    counts_by_sender = defaultdict(Counter)
    for export in parse_exports(read_rows(data_dir, "export_files")):
        for record in export.records:
            for name in export.columns:
                record.setdefault(
                    column_mapping.get((export.sender, name)), record[name]
                )
            municipio_id = lenient_integer(record.get("municipio_id"))
            if municipio_id not in (None, PLACEHOLDER_ID):
                counts_by_sender[export.sender][
                    classify_record(municipio_id, export.exported_at, record)
                ] += 1
    assert counts_by_sender
    assert to_multiset(
        monitoring.export_agreement_by_sender(spark, data_dir)
    ) == to_multiset(
        (
            sender,
            counts.total(),
            *(counts[name] for name in FINDINGS),
            counts["agreeing"] / counts.total(),
        )
        for sender, counts in counts_by_sender.items()
    )


def test_drift_is_flagged_only_when_distribution_changes(spark):
    loads = {1: "a" * 9 + "b" * 9, 2: "a" * 19 + "b" * 19, 3: "a" * 9}
    rows = [
        (date(2024, 1, day), kind) for day, kinds in loads.items() for kind in kinds
    ]
    bronze_df = make_df(spark, "ingestion_date date, kind string", rows)
    drift_df = monitoring.measure_drift(bronze_df, {"letter": col("kind")})
    assert sorted(map(tuple, drift_df.collect())) == [
        (date(2024, 1, 2), "letter", 0, False),
        (date(2024, 1, 3), "letter", pytest.approx(0.45 * math.log(0.95 / 0.05)), True),
    ]


def test_up_to_date_sender_agrees_despite_renamed_or_missing_columns(spark):
    contents = {"renames": b"municipio_id;uf\n1;SP", "stale": b"municipio_id;uf\n1;RS"}
    files = [
        (export_id, sender, datetime(2024, 2, 1), None, None, content)
        for export_id, (sender, content) in enumerate(contents.items())
    ]
    delivery_df = make_df(
        spark, "municipios_raw", [("1", "Itu", "SP"), ("2", "Ita", "RS")]
    )
    result_df = monitoring.compare_with_register(
        make_df(spark, "export_files", files),
        delivery_df,
        make_df(spark, "municipio_changes", []),
    )
    assert dict(result_df["sender", "agreeing_share"].collect()) == {
        "renames": 1.0,
        "stale": 0.0,
    }


def test_reconciliation_distinguishes_missing_changes_from_malformed_lines(spark):
    baseline_df = make_df(
        spark, "municipios_raw", [(str(n), "São Ju", "SP") for n in range(1, 12)]
    )
    changes = [(1, "U", "3", "São Ju", "MG", 2), (2, "D", "9", None, None, 2)]
    changes += [(3, "D", "10", None, None, 2), (4, "D", "1", None, None, 15)]
    log_rows = [
        (*row, None, datetime(2024, 1, day), datetime(2024, 1, day))
        for *row, day in changes
    ]
    # Synthetic lines: valid, comma-delimited, missing state, truncated, and corrupted character.
    lines = [
        "1;sao-ju;sp",
        "2,São Ju,SP",
        "3;São Ju",
        "4",
        "5;S\ufffdo Ju;SP",
        "6;São Ju;RS",
    ]
    lines += [
        "7;Outra;SP",
        "9;São Ju;SP",
        "11;São Ju;SP;extra",
        "12;Nova;SP",
        "Total;12",
    ]
    findings_df = monitoring.compare_log_with_delivery(
        baseline_df,
        make_df(spark, "municipio_changes", log_rows),
        make_df(
            spark, "feed_lines", [(1, *line) for line in enumerate(lines, start=1)]
        ),
        date(2024, 1, 15),
    )
    assert dict(findings_df["municipio_id", "finding"].collect()) == {
        4: "unreadable",
        5: "unreadable",
        6: "other_state",
        7: "other_name",
        8: "not_delivered",
        9: "delivered_after_delete",
        12: "never_logged",
    }


def test_no_salvaged_record_is_reported_as_not_delivered(spark, sample_dir):
    findings_df = monitoring.change_log_reconciliation(spark, sample_dir)
    missing_ids = to_multiset(
        findings_df.where("finding = 'not_delivered'").select("municipio_id")
    )
    salvaged_ids = to_multiset(
        salvage_malformed_lines(spark, sample_dir).select("municipio_id")
    )
    assert salvaged_ids and not missing_ids & salvaged_ids


def test_drift_distinguishes_long_ids_and_unknown_states_from_nulls(spark, tmp_path):
    loads = [
        (None, "a", None, date(2024, 1, 1)),
        ("1" * 20, "a", "ZZ", date(2024, 2, 1)),
    ] * 9
    data_dir = write_tables(tmp_path, municipios_loads=loads)
    drift_df = monitoring.distribution_drift_by_load(spark, data_dir)
    assert {row.trait for row in drift_df.collect() if row.has_drifted} == {
        "id_length",
        "known_state",
    }
