"""Tests for the sharded trigram model against an in-memory reference implementation."""

import zlib
from collections import Counter
from functools import cache
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl

from smeltery.llm.language_model import (
    DISCOUNTS,
    load_model,
    score_texts,
    train_and_score,
    train_model,
)
from smeltery.llm.ngram_trie import PROBABILITIES, quantise
from smeltery.llm.queries import score_fluency
from tests.llm.support import (
    documents,
    generate_text,
    tokenize_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_rows

BOUNDARY_TOKEN = None


@cache
def as_stored(probability: float) -> float:
    return PROBABILITIES[quantise(np.array(probability))]


class ReferenceModel:
    def __init__(self, texts, rounded=as_stored):
        self.counts, self.rounded = Counter(), rounded
        for text in texts:
            tokens = [BOUNDARY_TOKEN, *tokenize_words(text), BOUNDARY_TOKEN]
            self.counts.update([*zip(tokens[1:]), *zip(tokens, tokens[1:])])
            self.counts.update(zip(tokens, tokens[1:], tokens[2:]))
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.tokens = sum(
            count for ngram, count in self.counts.items() if len(ngram) == 1
        )

    def probability(self, *ngram) -> float:
        count, context = self.counts[ngram], ngram[:-1]
        if not context:
            return (count + 1) / (self.tokens + self.followers[()] + 1)
        lower_order_prob = self.probability(*ngram[1:])
        discount = DISCOUNTS[len(context) - 1]
        if not (context_count := self.counts[context]):
            return lower_order_prob
        discounted_prob = (
            self.rounded((count - discount) / context_count) if count else 0
        )
        return (
            discounted_prob
            + self.rounded(discount * self.followers[context] / context_count)
            * lower_order_prob
        )

    def figures(self, text) -> list:
        tokens = [BOUNDARY_TOKEN, *tokenize_words(text), BOUNDARY_TOKEN]
        ngrams = [tokens[max(i - 2, 0) : i + 1] for i in range(1, len(tokens))]
        return [
            len(ngrams),
            sum((ngram[-1],) in self.counts for ngram in ngrams),
            sum(log10(self.probability(ngram[-1])) for ngram in ngrams),
            sum(log10(min(self.probability(*ngram), 1)) for ngram in ngrams),
        ]


def assert_scores_match(scores_df, rows, reference: ReferenceModel) -> None:
    actual_df = scores_df.select(
        nvl("doc_id", lit(-1)), "n_tokens", "n_known", "base_score", "score"
    )
    expected = [[-1 if n is None else n, *reference.figures(text)] for n, text in rows]
    np.testing.assert_allclose(sorted(actual_df.collect()), sorted(expected), rtol=1e-9)


def test_smoothed_probabilities_sum_to_one_and_quantise_within_tolerance():
    texts = ["a b a c", "a b b", "", "c a b"]
    exact = ReferenceModel(texts, rounded=float)
    quantised = ReferenceModel(texts)
    for context in (
        (BOUNDARY_TOKEN,),
        (BOUNDARY_TOKEN, "a"),
        ("a", "b"),
        ("c", "c"),
        ("a", "new"),
    ):
        ngrams = [(*context, word) for word in ("a", "b", "c", BOUNDARY_TOKEN, "new")]
        assert sum(exact.probability(*ngram) for ngram in ngrams) == pytest.approx(1)
        for ngram in ngrams:
            assert quantised.probability(*ngram) == pytest.approx(
                exact.probability(*ngram), rel=0.05
            )


def test_scores_all_documents_with_model_fit_on_training_split(spark, sample_dir):
    rows = [row[:2] for row in read_rows(sample_dir, "documents")]
    held_out_ids = {n for n, _ in rows if zlib.crc32(str(n).encode()) % 7 == 2}
    reference = ReferenceModel(text for n, text in rows if n not in held_out_ids)
    scores_df = score_fluency(spark, sample_dir)
    assert_scores_match(scores_df, rows, reference)
    assert to_multiset(scores_df["doc_id", "held_out", "train_tokens"]) == to_multiset(
        (n, n in held_out_ids, reference.tokens) for n, _ in rows
    )
    trigram_score, unigram_score = (
        scores_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert trigram_score > unigram_score


def test_scores_match_reference_with_many_shards_bigram_skew_and_edge_cases(
    spark, tmp_path
):
    texts = [generate_text(40, seed).replace(" ", " of The ") for seed in range(60)]
    texts += [
        None,
        "",
        " \n",
        "É é",
        "a\xa0b",
        "one",
        "x " * 5000,
        generate_text(9000, 99),
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "of the unseen")]
    docs = with_conflicting_columns(documents(spark, rows))
    model, scores_df = train_and_score(
        docs, col("doc_id") % 3 > 0, str(tmp_path), shard_tokens=700
    )
    assert model.shards > 15 and model.vocabulary.shards > 2
    assert_scores_match(
        scores_df, rows, ReferenceModel(text for n, text in rows if n and n % 3)
    )


def test_loaded_model_scores_new_texts_of_any_length(spark, tmp_path):
    texts = ["a b c", "a b d", "c"]
    train_model(documents(spark, enumerate(texts)), str(tmp_path), shard_tokens=2)
    model = load_model(spark, str(tmp_path))
    reference = ReferenceModel(texts)
    rows = [(1, "A b c"), (2, "d new a b"), (3, f"a {'x' * 5_000_000} b")]
    assert_scores_match(score_texts(documents(spark, rows), model), rows, reference)
    assert score_texts(documents(spark, []), model).isEmpty()


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, tmp_path):
    model = train_model(documents(spark, []), str(tmp_path))
    assert to_multiset(
        score_texts(documents(spark, [(1, "a b")]), model)
    ) == to_multiset([(1, 3, 0, 0.0, 0.0)])
