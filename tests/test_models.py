"""Tests for the trained models, evaluated on held-out rows. The junk names are synthetic."""

from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise
from statistics import geometric_mean, mean

import pytest
from pyspark.sql.functions import expr

from smeltery.plans import predictions
from smeltery.plans.matching import extract_pair_features, score_pairs
from smeltery.plans.register import KNOWN_STATES
from smeltery.plans.register_sql import cleaned_subquery
from smeltery.sources.inputs import read_input
from tests.brute_force import edit_distance
from tests.support import to_multiset, make_df, read_rows, run_sql


def matches_heuristic(*values) -> bool:
    if None in values:
        return False
    left_name, left_state, right_name, right_state = (
        value.strip(" ").upper() for value in values
    )
    is_similar = (
        abs(len(left_name) - len(right_name)) <= 3
        and edit_distance(left_name, right_name) <= 3
    )
    return left_state == right_state and is_similar


def test_match_model_meets_heuristic_baseline_on_held_out_pairs(spark, sample_dir):
    scored, accuracy = score_pairs(read_input(spark, sample_dir, "reviewed_pairs"))
    predicted = {
        row.pair_id: row.predicted_same
        for row in scored.collect()
        if row.split == "test"
    }
    held_out = [
        pair for pair in read_rows(sample_dir, "reviewed_pairs") if pair[0] in predicted
    ]
    assert len(held_out) >= 200
    assert accuracy == pytest.approx(
        mean(predicted[pair[0]] == pair[5] for pair in held_out)
    )
    assert accuracy >= max(
        0.9, mean(matches_heuristic(*pair[1:5]) == pair[5] for pair in held_out)
    )


def test_match_probabilities_are_calibrated_on_held_out_pairs(spark, large_dir):
    pairs = read_input(spark, large_dir, "reviewed_pairs")
    held_out = (
        score_pairs(pairs)[0].where("split = 'test'").join(pairs, "pair_id").collect()
    )
    true_label_probs = [
        abs(row.match_probability - (not row.same_place)) for row in held_out
    ]
    assert min(true_label_probs) > 0
    assert geometric_mean(true_label_probs) > 0.8


def test_edit_distance_threshold_scales_with_name_length(spark):
    pairs = [
        (n, "A" * 120, "SP", ("B" * n).ljust(120, "A"), "SP", None) for n in (20, 21)
    ]
    features = extract_pair_features(make_df(spark, "reviewed_pairs", pairs))
    assert to_multiset(
        features.select("pair_id", "evidence.few_edits_for_length")
    ) == to_multiset([(20, True), (21, False)])


def test_all_edge_case_pairs_are_scored_independently_of_test_labels_and_row_order(
    spark, awkward_dir
):
    pairs = read_input(spark, awkward_dir, "reviewed_pairs")
    scored = score_pairs(pairs)[0].collect()
    splits = [
        (pair_id, "unlabelled" if label is None else "train" if pair_id % 5 else "test")
        for pair_id, *_, label in pairs.collect()
    ]
    assert to_multiset(row[:2] for row in scored) == to_multiset(splits)
    assert all(
        0 <= row[2] <= 1 and row.predicted_same == (row[2] >= 0.5) for row in scored
    )
    flipped = pairs.withColumn("same_place", expr("same_place != (pair_id % 5 = 0)"))
    assert to_multiset(score_pairs(flipped.repartition(3))[0]) == to_multiset(scored)


@pytest.mark.parametrize(
    ("verdict", "expected"), [(True, 0.75), (False, 0.25), (None, 0.5)]
)
def test_match_model_falls_back_to_smoothed_prior_without_both_classes(
    spark, verdict, expected
):
    pairs = make_df(
        spark, "reviewed_pairs", [(n, "a", "SP", None, None, verdict) for n in (1, 2)]
    )
    scored, accuracy = score_pairs(pairs)
    assert [row.match_probability for row in scored.collect()] == [
        pytest.approx(expected)
    ] * 2
    assert accuracy is None


def test_state_model_predicts_every_record_and_meets_id_prefix_baseline(
    spark, data_dir
):
    predicted, accuracy = predictions.propose_states(
        read_input(spark, data_dir, "municipios_raw")
    )
    rows = predicted.collect()
    sql = f"""
    SELECT DISTINCT municipio_id, municipio_name, state,
           CASE WHEN region = 'UNKNOWN' THEN 'unlabelled'
                WHEN length(municipio_name) % 5 = 0 THEN 'test' ELSE 'train' END
    FROM {cleaned_subquery("municipios_raw")}"""
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        run_sql(sql, data_dir)[1]
    )
    assert all(
        row.predicted_state in KNOWN_STATES and 0 < row.confidence <= 1 for row in rows
    )
    assert len({row[:2] for row in rows}) == len({row[:2] + row[4:] for row in rows})

    counts_by_prefix = defaultdict(Counter)
    for row in rows:
        if row.split == "train" and row.municipio_id is not None:
            counts_by_prefix[str(row.municipio_id)[:2]][row.state] += 1
    baseline = {
        prefix: max(sorted(counts), key=counts.get)
        for prefix, counts in counts_by_prefix.items()
    }
    held_out = [row for row in rows if row.split == "test"]
    assert accuracy == pytest.approx(
        mean(row.predicted_state == row.state for row in held_out)
    )
    if len(held_out) >= 200:
        assert accuracy >= mean(
            baseline.get(str(row[0])[:2]) == row.state for row in held_out
        )


def test_state_model_falls_back_to_name_when_id_is_missing(spark, either_scale):
    schema = "municipio_id int, municipio_name string, state string"
    train = [(110 + n, f"A{n}", "SP") for n in range(6)] + [
        (220, "B", "RS"),
        (221, "C", "RS"),
    ]
    unlabelled = [
        (None, "B", None),
        (119, "NEW", "ZZ"),
        (229, None, None),
        (None, None, None),
    ]
    predicted = predictions.predict_states(
        make_df(spark, schema, train), make_df(spark, schema, unlabelled)
    )
    assert {row[:2]: row[3:] for row in predicted.collect()} == {
        (None, "B"): ("RS", pytest.approx(1.25 / 2)),
        (119, "NEW"): ("SP", pytest.approx(6.75 / 7)),
        (229, None): ("RS", pytest.approx(2.25 / 3)),
        (None, None): ("SP", pytest.approx(0.75)),
    }


def test_junk_names_rank_first_regardless_of_frequency(spark, sample_dir):
    junk_names = [
        "ASDFGH",
        "QWERTY 123",
        "#REF!",
        "0000",
        "N/A",
        "ZZZZZZZ",
        "SÃƒÂ£O JOÃƒÂ£O",
    ]
    junk_names.append(" DE ".join(["LAGOA DAS PEDRAS"] * 30))
    injected_df = make_df(
        spark, "municipios_raw", [("1", name, "SP") for name in junk_names] * 300
    )
    raw = read_input(spark, sample_dir, "municipios_raw").union(injected_df)
    ranked = predictions.rank_suspect_names(raw).collect()
    assert [row.suspect_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert all(
        row.suspicion >= next_row.suspicion for row, next_row in pairwise(ranked)
    )
    suspects = {row.municipio_name for row in ranked if row.is_suspect}
    assert suspects >= set(map(str.upper, junk_names))
    assert len(suspects) < 0.03 * len(ranked)


def test_placeholders_resembling_real_names_are_flagged_as_suspect(spark, sample_dir):
    unlisted_placeholders = [
        "PROVISORIO",
        "CADASTRO NOVO",
        "SEM NOME",
        "CIDADE MODELO",
        "PENDENTE",
        "A DEFINIR",
    ]
    assert not set(predictions.PLACEHOLDER_WORDS) & set(
        " ".join(unlisted_placeholders).split()
    )
    rows = [
        (str(municipio_id), name, "SP")
        for name in unlisted_placeholders
        for municipio_id in range(4)
    ]
    injected_df = make_df(
        spark, "municipios_raw", [*rows, ("1", "Serra de Teste", "SP")]
    )
    raw = read_input(spark, sample_dir, "municipios_raw").union(injected_df)
    ranked = predictions.rank_suspect_names(raw).collect()
    assert {row.municipio_name for row in ranked if row.is_suspect} > {
        *unlisted_placeholders,
        "SERRA DE TESTE",
    }
    assert not any(
        row.is_suspect for row in sorted(ranked, key=lambda row: -row.id_count)[:5]
    )


def test_all_edge_case_names_are_scored(spark, awkward_dir, either_scale):
    sql = f"""
    SELECT municipio_name, count(*) FROM {cleaned_subquery("municipios_raw")}
    WHERE municipio_name <> '' GROUP BY 1"""
    ranked = predictions.score_suspect_names(spark, awkward_dir).where("surprise > 0")
    assert to_multiset(ranked.select("municipio_name", "row_count")) == to_multiset(
        run_sql(sql, awkward_dir)[1]
    )


def test_forecast_extrapolates_linear_trend_from_previous_loads(spark):
    days = [date(2024, 1, day) for day in (1, 2, 4, 6)]
    counts = {"SP": [2, 4, 8, 15], "MG": [6, 4, 0, 0], "RS": [0, 0, 0, 3]}
    rows = [
        ("1", "x", state, day)
        for state, series in counts.items()
        for day, count in zip(days, series)
        for _ in range(count)
    ]
    loads = make_df(spark, "municipios_loads", rows)
    assert to_multiset(predictions.forecast_volumes(loads)) == to_multiset(
        [
            ("SP", 15, 12.0, 1.25, False),
            ("MG", 0, 1.0, 0.0, True),
            ("RS", 3, 1.0, 3.0, True),
        ]
    )
    assert predictions.forecast_volumes(
        loads.where("ingestion_date < '2024-01-03'")
    ).isEmpty()
