"""Tests for language identification, using brute-force CRF inference and held-out documents."""

import zlib
from itertools import pairwise, product
from statistics import mean

import numpy as np
import pytest

from smeltery.llm import crf
from smeltery.llm.language_id import (
    fit_language_tagger,
    identify_languages,
    filter_by_language_share,
    label_words,
)
from smeltery.llm.queries import predict_languages
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_rows


@pytest.fixture(scope="module")
def tagger(spark):
    # The word "ok" appears in every language.
    rows = [
        (
            n,
            " ok ".join(
                generate_text(8, n + seed_offset, lang)
                for seed_offset in range(0, 900, 300)
            ),
            lang,
        )
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]
    edge_cases = [
        (None, "ka ti", "xa"),
        (900, None, "xa"),
        (901, "123", "digits"),
        (902, "sch", None),
    ]
    return fit_language_tagger(
        with_conflicting_columns(documents(spark, rows + edge_cases))
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 12])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = [list(path) for path in product(range(3), repeat=end - start)]
        positions = range(start, end)
        emission_scores = np.array([scores[positions, path].sum() for path in paths])
        weights = np.exp(
            emission_scores + [transitions[path[:-1], path[1:]].sum() for path in paths]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = crf.forward_backward(crf.compute_potentials(scores), offsets, transitions)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_labels = {row[0]: row[2] for row in read_rows(sample_dir, "documents")}
    predictions = predict_languages(spark, sample_dir).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in true_labels
    )
    assert (
        mean(
            row.lang_pred == true_labels[row.doc_id]
            for row in predictions
            if row.held_out
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_labels_code_switched_text_and_resolves_shared_words_from_context(
    spark, tagger
):
    segment_langs = ["xa", "xb", "xa", "xc", "xb"] * 20
    segments = [
        f"{generate_text(5, seed, lang)} ok {generate_text(5, seed + 100, lang)}"
        for seed, lang in enumerate(segment_langs, start=2000)
    ]
    words = label_words(documents(spark, [(1, ", ".join(segments))]), tagger).collect()
    is_correct = {
        row.position: row.lang == segment_langs[row.position // 11] for row in words
    }
    assert len(is_correct) == 1100 and mean(is_correct.values()) > 0.98
    assert all(is_correct[row.position] for row in words if row.word == "ok")
    assert (tagger.transitions.argmax(axis=1) == np.arange(3)).all()


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, tagger):
    long_text = f"{generate_text(150_000, 1, 'xb')} {generate_text(350_000, 2, 'xa')}"
    texts = [None, "", "12 + 3 = ½ ́", "ЛОВА", "ЛОВА", long_text, "中"]
    docs = documents(spark, [(n or None, text, "xb") for n, text in enumerate(texts)])
    predictions = (
        identify_languages(with_conflicting_columns(docs), tagger)
        .orderBy("doc_id")
        .collect()
    )
    assert tagger.languages == tuple(SYLLABLES)
    assert [row.lang_pred for row in predictions[:6]] == [
        "und",
        "und",
        "und",
        "xc",
        "xc",
        "xa",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and predictions[
        6
    ].lang_pred in SYLLABLES
    assert (predictions[5].n_words, predictions[5].score) == (
        500_000,
        pytest.approx(0.7, abs=0.01),
    )
    assert identify_languages(documents(spark, []), tagger).isEmpty()


def test_filter_keeps_only_texts_with_a_dominant_language(spark, tagger):
    def make_mixed_text(xa_percent: int) -> str:
        return f"{generate_text(xa_percent, 1, 'xa')} {generate_text(100 - xa_percent, 2, 'xb')}"

    expected_rows = [
        (1, make_mixed_text(100)),
        (1, make_mixed_text(100)),
        (2, make_mixed_text(20)),
        (None, make_mixed_text(100)),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*expected_rows, (3, make_mixed_text(50)), (4, None), (5, "42")]
        )
    )
    expected_df = with_conflicting_columns(documents(spark, expected_rows))
    assert to_multiset(filter_by_language_share(docs, tagger)) == to_multiset(
        expected_df
    )
    unlabelled_tagger = fit_language_tagger(docs)
    assert to_multiset(
        identify_languages(docs, unlabelled_tagger).select("lang_pred")
    ) == {("und",): 7}
    assert filter_by_language_share(docs, unlabelled_tagger).count() == 5
