"""Tests for how typo detection partitions words and that it finds every pair one edit apart."""

from itertools import combinations, product
from random import Random

import pytest

from smeltery import settings
from smeltery.operators import typos
from smeltery.operators.typos import one_edit_pairs
from smeltery.plans.names import find_near_duplicate_names
from tests.brute_force import is_one_edit_apart
from tests.support import to_multiset, make_df

_WORDS_SCHEMA = "kind int, word string"


def find_one_edit_pairs(rows) -> list[tuple]:
    return [
        (left, right)
        for left, right in combinations(sorted(rows), 2)
        if left[0] == right[0] and is_one_edit_apart(left[1], right[1])
    ]


def test_shuffles_words_once_and_generates_deletion_variants_locally(
    spark, written_plans
):
    rows = [(1, "ITAPETININGA"), (1, "ITAPETINIGA"), (1, "PELOTAS")]
    assert to_multiset(
        one_edit_pairs(make_df(spark, _WORDS_SCHEMA, rows), "word", ["kind"])
    ) == to_multiset(find_one_edit_pairs(rows))
    search_plan = written_plans[-1]
    assert search_plan.count(") Exchange") == 1
    assert "hashpartitioning(remainder" not in search_plan


def test_partition_count_scales_with_text_size(spark, written_plans, monkeypatch):
    monkeypatch.setattr(typos, "_LETTERS_PER_TASK", 10)
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    rows = [(1, f"{number:010}") for number in range(num_partitions)]
    one_edit_pairs(make_df(spark, _WORDS_SCHEMA, rows), "word", ["kind"])
    assert f", {num_partitions}), REPARTITION_BY_NUM" in written_plans[-1]


def test_finds_every_edit_type_at_any_position_and_word_length(spark, either_scale):
    rng, rows = Random(11), set()
    for length in range(15):
        for word in ("abcdefghijklmn"[:length], "".join(rng.choices("aã😀", k=length))):
            for position in range(length + 1):
                prefix, suffix = word[:position], word[position:]
                suffix_variants = [
                    suffix,
                    "z" + suffix,
                    suffix[1:],
                    "z" + suffix[1:],
                    suffix[1:2] + suffix[:1] + suffix[2:],
                ]
                rows |= {(length, prefix + variant) for variant in suffix_variants}
    pairs_df = one_edit_pairs(make_df(spark, _WORDS_SCHEMA, rows), "word", ["kind"])
    assert to_multiset(pairs_df) == to_multiset(find_one_edit_pairs(rows))


@pytest.mark.parametrize("pattern", ["{} DO NORTE", "VILA {} SUL", "DISTRITO {}"])
def test_skewed_words_are_partitioned_by_deletion_variant(
    spark, written_plans, pattern
):
    rows = [
        (1, pattern.format("".join(digits))) for digits in product("012345", repeat=3)
    ]
    rows += [(1, "PELOTAS"), (1, "PELOTSA"), (1, rows[0][1][1:]), (1, rows[0][1][:-1])]
    with settings.configured(spark, {settings.HOT_KEY_ROWS: len(rows)}):
        pairs_df = one_edit_pairs(make_df(spark, _WORDS_SCHEMA, rows), "word", ["kind"])
    assert "hashpartitioning(remainder" in written_plans[-1]
    assert to_multiset(pairs_df) == to_multiset(find_one_edit_pairs(rows))


def test_skips_null_words_but_matches_empty_words_and_null_groups(spark, either_scale):
    rows = [(kind, word) for kind in (1, None) for word in (None, "", "a")]
    pairs_df = one_edit_pairs(make_df(spark, _WORDS_SCHEMA, rows), "word", ["kind"])
    assert to_multiset(pairs_df) == to_multiset(
        ((kind, ""), (kind, "a")) for kind in (1, None)
    )


def test_near_duplicate_names_count_occurrences_and_require_state_but_not_id(
    spark, either_ansi_mode
):
    matching_rows = [
        ("1", "Itu", "SP"),
        ("1", "Itu", "SP"),
        (None, " itu ", "sp"),
        ("x", "Itú", "SP"),
    ]
    edge_case_rows = [
        (None, None, None),
        ("2", None, "SP"),
        ("3", " ", "SP"),
        ("4", "I", "SP"),
    ]
    invalid_state_rows = [
        ("5", "Ita", None),
        ("6", "Ito", None),
        ("7", "Ita", "XX"),
        ("8", "Ito", "XX"),
    ]
    raw_df = make_df(
        spark, "municipios_raw", matching_rows + edge_case_rows + invalid_state_rows
    )
    assert to_multiset(find_near_duplicate_names(raw_df)) == to_multiset(
        [("SP", "ITU", "ITÚ", 3, 1)]
    )
