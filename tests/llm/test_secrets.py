"""Tests for secret scanning against Python regexes. All keys and passwords are synthetic."""

import hashlib
import re
from collections import Counter
from itertools import pairwise
from math import sqrt
from random import Random
from statistics import mean, pstdev

import pytest

from smeltery.llm.queries import find_secrets
from smeltery.llm.secrets import ENCODINGS, run_randomness_tests, scan_secrets
from smeltery.sources.inputs import input_path
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset, make_df, get_physical_plan, read_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
IDENTIFIER_PARTS = "get set user name abstract factory request handler buffer stream index value node".split()


def find_expected_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def random_key(encoding: str, length: int, seed: int) -> str:
    return "".join(Random(seed).choices(ENCODINGS[encoding], k=length))


def detect_spans(spark, texts) -> list[list]:
    spans_by_id = dict(scan_secrets(documents(spark, enumerate(texts))).collect())
    return [spans_by_id[doc_id] for doc_id in range(len(texts))]


def test_known_pattern_spans_match_python_regexes(spark, sample_dir, tmp_path):
    rng = Random(1)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "A7" * 7,
        "0f" * 4,
        *"😀 \n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        None,
        "token=secret = AAAAAAAAAAAAAA",
        f"{generate_text(500_000, 1)} {'ab' * 8} " * 2,
    ]
    texts += [
        "0123456789abcdef " * 20_000,
        *(row[1] for row in read_rows(sample_dir, "documents")),
    ]
    documents(spark, enumerate(texts)).write.parquet(input_path(tmp_path, "documents"))
    rows = find_secrets(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        expected = find_expected_spans(texts[row.doc_id])
        kind_counts = Counter(span.partition(":")[0] for span in expected)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span and span[:6] != "random"
        ] == expected
    assert all(sum(row[i] for row in rows) > 20 for i in (1, 2, 3))


def test_randomness_scores_match_formulas_and_are_standardised(spark):
    keys = [random_key("base62", 48, seed) for seed in range(600)]
    results = run_randomness_tests(make_df(spark, "string string", zip(keys))).collect()
    for row in results[:20]:
        values = [ENCODINGS["base62"].index(char) - 30.5 for char in row.string]
        chi_squared = sum(
            (row.string.count(char) - 48 / 62) ** 2 * 62 / 48
            for char in ENCODINGS["base62"]
        )
        sign_changes = sum(left * right < 0 for left, right in pairwise(values))
        serial_correlation = (
            mean(left * right for left, right in pairwise(values))
            / pstdev(range(62)) ** 2
        )
        assert row.chi_squared == pytest.approx(
            (chi_squared - 61) / sqrt(2 * 61 * 47 / 48)
        )
        assert row.runs == pytest.approx((47 / 2 - sign_changes) / sqrt(47 / 4))
        assert row.serial == pytest.approx(serial_correlation * sqrt(47))
    for name in ("chi_squared", "runs", "serial"):
        scores = [row[name] for row in results]
        assert (mean(scores), pstdev(scores)) == pytest.approx((0, 1), abs=0.15)


def test_detects_random_keys_in_every_encoding(spark):
    cases = [(encoding, seed) for encoding in ENCODINGS for seed in range(100)]
    detected = detect_spans(
        spark, [f"é {random_key(encoding, 40, seed)}== end" for encoding, seed in cases]
    )
    hits = Counter(
        encoding
        for (encoding, _), spans in zip(cases, detected)
        if ("random", 2, 42) in [span[:3] for span in spans]
    )
    assert hits.keys() == ENCODINGS.keys() and min(hits.values()) >= 95
    assert {span.encoding for spans in detected for span in spans} >= hits.keys()


def test_ignores_identifiers_paths_and_non_random_strings(spark):
    rng = Random(2)
    identifiers = [
        "".join(map(str.title, rng.sample(IDENTIFIER_PARTS, 6))) for _ in range(200)
    ]
    identifiers += [
        separator.join(rng.sample(IDENTIFIER_PARTS, 6)) + "2"
        for separator in "/_-"
        for _ in range(70)
    ]
    assert mean(map(bool, detect_spans(spark, identifiers))) <= 0.05
    non_random_strings = [
        ENCODINGS["base62"],
        "Ab1" * 12,
        "A" * 30,
        "donaudampfschifffahrtsgesellschaft",
    ]
    assert not any(detect_spans(spark, non_random_strings))


def test_detections_match_weighted_benjamini_hochberg_procedure(spark):
    strings = [random_key("base36", 20 + seed % 12, seed) for seed in range(30)]
    strings += [f"GetUserNameOfTheStreamHandler{i}" for i in range(60)]
    results = (
        run_randomness_tests(make_df(spark, "string string", zip(strings)))
        .dropna()
        .collect()
    )
    total_length = sum(len(row.string) for row in results)
    ranked = sorted(
        (row.p_value * total_length / len(row.string), row.string) for row in results
    )
    cutoff_rank = max(
        rank for rank, (value, _) in enumerate(ranked, start=1) if value <= 0.05 * rank
    )
    text = " ".join(strings)
    [spans] = detect_spans(spark, [text])
    assert {text[span.start : span.end] for span in spans} == {
        candidate for _, candidate in ranked[:cutoff_rank]
    }
    assert 0 < cutoff_rank < sum(row.p_value <= 0.05 for row in results)


def test_returns_one_result_per_edge_case_row_without_python_udfs(spark):
    key = "AKIA" + "A" * 14
    docs = with_conflicting_columns(
        documents(spark, [(1, key), (1, key), (1, ""), (None, None)])
    )
    result_df = scan_secrets(docs)
    plan = get_physical_plan(result_df)
    assert "Python" not in plan and plan.count(") Exchange") == 1
    counts = to_multiset((doc_id, len(spans)) for doc_id, spans in result_df.collect())
    assert counts == to_multiset([(1, 1), (1, 1), (1, 0), (None, 0)])
    assert scan_secrets(documents(spark, [])).isEmpty()
