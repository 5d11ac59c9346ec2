"""Tests for value-based matching of renamed columns, checked against plain Python."""

from collections import Counter, defaultdict
from datetime import datetime

from smeltery.datasets import MUNICIPIOS
from smeltery.plans import renames
from smeltery.plans.schemas import exports_to_bronze
from tests.brute_force import parse_exports, standardize
from tests.support import to_multiset, make_df, read_rows

KNOWN_COLUMNS = MUNICIPIOS.columns


def expected_matches(data_dir: str) -> dict[tuple, tuple]:
    counts_by_value = defaultdict(Counter)
    for row in read_rows(data_dir, "municipios_raw"):
        for name, value in zip(KNOWN_COLUMNS, row):
            counts_by_value[standardize(value)][name] += 1
    column_by_value = {
        value: max(KNOWN_COLUMNS, key=counts.__getitem__)
        for value, counts in counts_by_value.items()
    }

    match_counts = defaultdict(Counter)
    for export in parse_exports(read_rows(data_dir, "export_files")):
        for record in export.records:
            for name in record.keys() - KNOWN_COLUMNS:
                if value := standardize(record[name]):
                    match_counts[export.sender, name][column_by_value.get(value)] += 1
    matches = {}
    for column, counts in match_counts.items():
        best_match = max(KNOWN_COLUMNS, key=counts.__getitem__)
        share = counts[best_match] / counts.total()
        matches[column] = (counts.total(), best_match if share > 0.5 else None, share)
    return matches


def test_columns_are_matched_by_majority_of_values(spark, data_dir, either_scale):
    expected = [
        (*column, *match) for column, match in expected_matches(data_dir).items()
    ]
    assert to_multiset(renames.match_renamed_columns(spark, data_dir)) == to_multiset(
        expected
    )


def test_ingestion_preserves_values_of_renamed_columns(spark, large_dir):
    column_mapping = {
        column: match[1] for column, match in expected_matches(large_dir).items()
    }
    renamed = {(name, target) for (_, name), target in column_mapping.items() if target}
    assert renamed == {("uf", "state"), ("nome", "municipio_name")}

    expected = []
    for export in parse_exports(read_rows(large_dir, "export_files")):
        header = export.columns or []
        aliases = {
            column_mapping.get((export.sender, name)): name for name in reversed(header)
        }
        source_columns = [
            name if name in header else aliases.get(name) for name in KNOWN_COLUMNS
        ]
        for record_no, record in enumerate(export.records, start=1):
            values = [
                value and value.strip(" ") for value in map(record.get, source_columns)
            ]
            expected.append(
                (export.export_id, record_no, *values, export.exported_at.date())
            )
    assert to_multiset(renames.ingest_renamed_exports(spark, large_dir)) == to_multiset(
        expected
    )


def test_alias_applies_only_to_its_sender_when_target_column_is_missing(
    spark, either_scale
):
    contents = [
        ("a", b"cod;sigla;uf\n1;mg;sp\n2;;SP"),
        ("a", b"uf;state\nMG;"),
        ("b", b"uf\nSP\nother"),
        ("b", b""),
    ]
    rows = [
        (export_id, sender, datetime(2024, 1, 1), None, None, content)
        for export_id, (sender, content) in enumerate(contents, start=1)
    ]
    files_df = make_df(spark, "export_files", rows)
    register_rows = [
        ("1", "Itu", "SP"),
        ("2", "SP", "MG"),
        ("3", None, "SP"),
        (None, None, None),
    ]
    matches_df = renames.match_columns(
        files_df, make_df(spark, "municipios_raw", register_rows)
    )
    bronze_df = exports_to_bronze(*renames.resolve_column_aliases(files_df, matches_df))
    assert to_multiset(bronze_df.drop("ingestion_date")) == to_multiset(
        [
            (1, 1, "1", None, "mg"),
            (1, 2, "2", None, None),
            (2, 1, None, None, None),
            (3, 1, None, None, None),
            (3, 2, None, None, None),
        ]
    )
