"""Tests for column expressions: casts, text normalization and labels."""

import re
import unicodedata
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from smeltery.datasets import REGIONS
from smeltery.functions import casts, delimited, text
from smeltery.functions.labels import (
    all_matching_labels,
    first_matching_label,
    group_label,
)
from smeltery.settings import configured
from tests.awkward import NAMES, NBSP
from tests.brute_force import repair_name
from tests.support import evaluate

# Alphabet for synthetic test strings, which often look double-encoded (mojibake).
EDGE_CASE_CHARACTERS = "aoAÃÂ£©ãçß \t" + NBSP + chr(0x303) + chr(0x327) + chr(0x212B)


def assert_evaluates_to(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def test_lenient_integer_truncates_fractions_and_returns_null_for_invalid_input(
    spark, either_ansi_mode
):
    valid = {
        "12": 12,
        "+12": 12,
        "-12": -12,
        "007": 7,
        "12.7": 12,
        "-12.": -12,
        ".5": 0,
        ".": 0,
    }
    edge_cases = {"\t4 ": 4, "2147483647": 2147483647, "-2147483648.9": -2147483648}
    invalid = [
        "",
        "-",
        "abc",
        "1e3",
        "1.2E+08",
        "0x1F",
        "1_000",
        "2147483648",
        "١٢",
        f"1{NBSP}",
        None,
    ]
    assert_evaluates_to(
        spark, casts.lenient_integer, {**valid, **edge_cases, **dict.fromkeys(invalid)}
    )


@pytest.mark.parametrize("integer_type", ["int", "bigint"])
def test_integer_casts_match_builtin_casts_for_all_short_strings(spark, integer_type):
    alphabet = "+-.07 \n\x7f\x85e"
    strings = [
        "".join(chars) for n in range(5) for chars in product(alphabet, repeat=n)
    ]
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        legacy = evaluate(spark, lambda value: value.cast(integer_type), strings)
    exact = evaluate(spark, lambda value: value.try_cast(integer_type), strings)
    assert (
        evaluate(
            spark, lambda value: casts.lenient_integer(value, integer_type), strings
        )
        == legacy
    )
    assert (
        evaluate(spark, lambda value: casts.exact_integer(value, integer_type), strings)
        == exact
    )


@pytest.mark.parametrize("bad", ["12.7", "", "2147483648"])
def test_strict_conversion_error_includes_invalid_value(spark, either_ansi_mode, bad):
    def convert_strictly(value):
        return casts.convert_or_fail(value, "int", "code")

    assert_evaluates_to(spark, convert_strictly, {"007": 7, " +12": 12, None: None})
    with pytest.raises(Exception, match=f"code is no valid int: '{bad}'"):
        evaluate(spark, convert_strictly, ["1", bad])


def test_decimals_accept_comma_or_point_separator_and_round_half_up(
    spark, either_ansi_mode
):
    valid = {"1,005": Decimal("1.01"), "2.994": Decimal("2.99"), "7": Decimal("7.00")}
    invalid = ["9999999999,995", "1.200,5", "-1", ",5", "5,", "3 km2", "", "9" * 50]
    assert_evaluates_to(
        spark,
        lambda value: casts.convert(value, "decimal(12,2)"),
        valid | dict.fromkeys(invalid),
    )


def test_date_parsing_requires_valid_date_in_exact_format(spark, either_ansi_mode):
    invalid = [
        "29/02/1900",
        "00/01/2000",
        "1/2/2000",
        "01/02/03",
        "01/01/0000",
        "2000-02-29",
    ]
    assert_evaluates_to(
        spark,
        casts.day_first_date,
        {"29/02/2000": date(2000, 2, 29)} | dict.fromkeys(invalid),
    )
    invalid = ["2023-02-29", "2024-2-9", "2024", "2024-02-09T00", "0000-01-01"]
    assert_evaluates_to(
        spark,
        casts.iso_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_standardize_trims_only_spaces_and_uses_full_unicode_case_mapping(spark):
    cases = {
        " são ": "SÃO",
        "straße": "STRASSE",
        "\tsp": "\tSP",
        f"a{NBSP}": f"A{NBSP}",
        "  ": "",
    }
    assert_evaluates_to(spark, text.standardize, {**cases, None: None})


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS), min_size=30))
def test_repair_matches_reference_implementation(spark, strings):
    strings = [*strings, *filter(None, NAMES)]
    assert evaluate(spark, text.repair, strings) == list(map(repair_name, strings))


def test_letters_and_digits_matches_nfd_decomposition_for_all_code_points(spark):
    chars = [
        chr(code_point)
        for code_point in range(1, 0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    chunks = [
        "".join(chars[start : start + 4096]) for start in range(0, len(chars), 4096)
    ]
    expected = [
        re.sub("[^A-Z0-9]", "", unicodedata.normalize("NFD", chunk)) for chunk in chunks
    ]
    assert evaluate(spark, text.letters_and_digits, chunks) == expected


@pytest.mark.parametrize("delimiter", [";", "|", "\t", "\\", ".*", "¦"])
def test_fields_are_split_on_unquoted_delimiters(spark, delimiter):
    cases = {
        "": [""],
        "a;;b;": ["a", "", "b", ""],
        '"a;b";"";"say ""hi"";";': ["a;b", "", 'say "hi";', ""],
        'a"b; c ': ['a"b', " c "],
        '"' + 'x""' * 5000 + '"': ['x"' * 5000],
    }
    cases = {
        line.replace(";", delimiter): [
            value.replace(";", delimiter) for value in values
        ]
        for line, values in cases.items()
    }
    pattern = delimited.escape_regex(lit(delimiter))
    assert_evaluates_to(
        spark, lambda line: delimited.split_fields(line, pattern), cases
    )
    counts = {line: len(values) for line, values in cases.items()}
    assert_evaluates_to(
        spark, lambda line: delimited.count_fields(line, delimiter), counts
    )


def test_each_state_maps_to_one_region_and_other_values_to_unknown(spark):
    known = {state: region for region, states in REGIONS.items() for state in states}
    assert len(known) == 27
    unknown = dict.fromkeys(["ZZ", "sp", "\tSP", "", None], "UNKNOWN")
    assert_evaluates_to(
        spark, lambda state: group_label(state, REGIONS, "UNKNOWN"), known | unknown
    )


def test_labels_follow_rule_order(spark):
    def build_rules(value):
        return {"has_a": value.contains("a"), "has_b": value.contains("b")}

    assert_evaluates_to(
        spark,
        lambda v: first_matching_label(build_rules(v), "no"),
        {"ba": "has_a", "b": "has_b", None: "no"},
    )
    assert_evaluates_to(
        spark,
        lambda v: all_matching_labels(build_rules(v)),
        {"ba": "has_a,has_b", "c": "", None: ""},
    )
    assert_evaluates_to(spark, lambda v: first_matching_label({}, "no"), {"a": "no"})
