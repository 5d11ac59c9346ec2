"""Tests for toxicity scoring against held-out labels. All abusive texts are synthetic."""

import zlib
from collections import Counter
from itertools import pairwise
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm.corpus import CORPUS_SCHEMAS
from smeltery.llm.queries import predict_toxicity
from smeltery.llm.toxicity import fit_toxicity_model, score_toxicity
from smeltery.llm.toxicity_features import FEATURE_NAMES, Lexicon, extract_features
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset, make_df, read_rows


def features_of(*texts: str) -> list[dict]:
    empty_lexicon = Lexicon(np.empty(0, np.int64), np.empty(0))
    return [
        dict(zip(FEATURE_NAMES, row))
        for row in extract_features(pa.array(texts), empty_lexicon)
    ]


def test_extracts_features_independently_per_text():
    toxic, empty, trailing_insult, leading_pronoun = features_of(
        "YOU are an 1d10t!!", "", "a b idiot", "you too"
    )
    assert {name: value for name, value in toxic.items() if value} == {
        "insult_count": 1,
        "insult_density": 1 / 4,
        "second_person_density": 1 / 4,
        "second_person_proximity": 1 / 3,
        "capitals_rate": 1 / 4,
        "punctuation_rate": 2 / 18,
        "exclamation_rate": 2 / 4,
        "obfuscation_rate": 1 / 4,
        "obfuscated_abuse_count": 1,
        "log_words": np.log1p(4),
    }
    assert not any(empty.values()) and not any(features_of("")[0].values())
    assert (
        trailing_insult["second_person_proximity"]
        == leading_pronoun["second_person_proximity"]
        == 0
    )


@pytest.mark.parametrize(
    "word", "i.d.i.o.t IDIOOOT $tupid stupid$$$ l0sers, id!ot".split()
)
def test_detects_obfuscated_insults(word):
    assert features_of(f"what {word} indeed")[0]["insult_count"] == 1


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    true_labels = {n: toxic for n, _, toxic in read_rows(large_dir, "labels")}
    predictions = predict_toxicity(spark, large_dir).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (n, zlib.crc32(str(n).encode()) % 3 == 1)
        for n, *_ in read_rows(large_dir, "documents")
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    held_out = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted) for row in held_out
    )
    # About 1 in 16 texts labelled toxic contains no abusive words, which limits recall.
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.97
    )
    assert mean((row.score - true_labels[row.doc_id]) ** 2 for row in held_out) < 0.01


def test_learns_toxic_stem_from_labels_and_scores_edge_case_rows(spark):
    suffixes = ["a", "es", "ig", "om"]
    rows = [
        (n, generate_text(30, n) + f" zorv{suffixes[n % 4]}" * 2 * (n % 5 == 0))
        for n in range(400)
    ]
    labels = [(n, None, int(n % 5 == 0)) for n in range(400)]
    labels += [(None, 1, 1), (400, 1, None), (5, 1, 0), (999, 1, 1), (401, 1, 0)]
    model = fit_toxicity_model(
        with_conflicting_columns(
            documents(spark, [*rows, (400, "zorva"), (401, None), rows[0]])
        ),
        with_conflicting_columns(make_df(spark, CORPUS_SCHEMAS["labels"], labels)),
        trees=5,
    )
    clean_text = generate_text(30, 1000)
    unseen_variants = "Z0RVULENT zorvish "
    test_rows = [
        (1, f"{clean_text} {unseen_variants}"),
        (2, clean_text),
        (2, clean_text),
        (3, None),
        (None, ""),
    ]
    test_rows.append((4, f"{generate_text(480_000, 1)} {unseen_variants * 16_000}"))
    scores_df = score_toxicity(
        with_conflicting_columns(documents(spark, test_rows)), model
    )
    assert to_multiset(
        (n, round(score)) for n, score in scores_df.collect()
    ) == to_multiset([(1, 1), (2, 0), (2, 0), (3, 0), (None, 0), (4, 1)])
    assert all(low <= high for low, high in pairwise(model.calibration.predictions))
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = documents(spark, [(1, "you idiot")])
    model = fit_toxicity_model(
        docs, make_df(spark, CORPUS_SCHEMAS["labels"], []), trees=3
    )
    assert score_toxicity(docs, model).first().score < 0.1
