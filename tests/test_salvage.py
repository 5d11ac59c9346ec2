"""Tests for recovering records from malformed lines. The malformed lines here are synthetic."""

from collections import defaultdict

from smeltery.plans.register import KNOWN_STATES, PLACEHOLDER_ID
from smeltery.plans.register_sql import SPLIT_LINES
from smeltery.plans.salvage import recover_malformed_lines, salvage_malformed_lines
from tests.brute_force import lenient_integer, split_line, standardize
from tests.support import to_multiset, make_df, read_rows, run_sql


def find_first_valid_parse(text: str, states_by_id: dict) -> tuple | None:
    fields = split_line(text, ";")
    if len(fields) == 3:
        return None
    candidates = [
        ("other_delimiter", split_line(text, delimiter)) for delimiter in ",|\t"
    ]
    if len(fields) > 3:
        candidates.append(("extra_fields", fields[:3]))
        candidates.append(
            ("split_name", [fields[0], ";".join(fields[1:-1]), fields[-1]])
        )
    if len(fields) == 2:
        candidates.append(
            ("missing_state", [*fields, *states_by_id[lenient_integer(fields[0])]])
        )
    for strategy, (raw_id, *values) in candidates:
        municipio_id = lenient_integer(raw_id)
        values = list(map(standardize, values))
        if (
            municipio_id is not None
            and len(values) == 2
            and values[0]
            and values[1] in KNOWN_STATES
        ):
            return strategy, municipio_id, *values
    return None


def test_each_line_is_recovered_with_first_valid_parse(spark, data_dir, either_scale):
    states_by_id = defaultdict(set)
    for raw_id, _, raw_state in read_rows(data_dir, "municipios_raw"):
        municipio_id = lenient_integer(raw_id)
        state = standardize(raw_state)
        if municipio_id not in (None, PLACEHOLDER_ID) and state in KNOWN_STATES:
            states_by_id[municipio_id].add(state)
    sql = f"SELECT file_id, line_no, text FROM {SPLIT_LINES} WHERE is_record"
    expected = [
        (file_id, line_no, *parsed)
        for file_id, line_no, text in run_sql(sql, data_dir)[1]
        if (parsed := find_first_valid_parse(text, states_by_id))
    ]
    assert expected
    assert to_multiset(salvage_malformed_lines(spark, data_dir)) == to_multiset(
        expected
    )


def test_applies_each_recovery_strategy_and_skips_unrecoverable_lines(spark):
    cases = {
        '1,"Itu, Velha",sp\r': ("other_delimiter", 1, "ITU, VELHA", "SP"),
        "2|Itu|MG": ("other_delimiter", 2, "ITU", "MG"),
        "3;Itu;RS;SP": ("extra_fields", 3, "ITU", "RS"),
        "4;Um;Dois;Três;BA": ("split_name", 4, "UM;DOIS;TRÊS", "BA"),
        "05;Itu": ("missing_state", 5, "ITU", "AM"),
        "6;Itu": None,
        "5;Itu;;": None,
        "5; ": None,
        "TOTAL;12": None,
        "id,nome,uf": None,
        "7;Itu;SP": None,
    }
    lines_df = make_df(
        spark, "feed_lines", [(1, *line) for line in enumerate(cases, start=1)]
    )
    register_df = make_df(
        spark, "municipios_raw", [("5", "", "am"), ("6", "", "SP"), ("6", "", "MG")]
    )
    expected = [
        (1, line_no, *parsed)
        for line_no, parsed in enumerate(cases.values(), 1)
        if parsed
    ]
    assert to_multiset(recover_malformed_lines(lines_df, register_df)) == to_multiset(
        expected
    )
