"""Tests for the sampling weights and limits of temperature-based source mixing."""

from collections import Counter
from math import log2
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from smeltery.llm.mixing import MixTarget, choose_exponent, mix_sources
from smeltery.llm.queries import draw_mixture
from tests.llm.support import documents, tokenize_words, with_conflicting_columns
from tests.support import to_multiset, make_df, read_rows

MAX_DOC_TOKENS = 40
SOURCES = {"web": 3000, "books": 600, "code": 120, None: 40}


@pytest.fixture(scope="module")
def sized(spark):
    rng = Random(1)
    source_names = [name for name, count in SOURCES.items() for _ in range(count)]
    rows = [
        (n, name, rng.randint(0, MAX_DOC_TOKENS)) for n, name in enumerate(source_names)
    ]
    return make_df(spark, "doc_id bigint, source string, tokens int", rows)


def compute_sampling_weights(token_counts: np.ndarray, exponent: float) -> np.ndarray:
    return token_counts**exponent / (token_counts**exponent).sum()


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    token_counts = np.array([9000.0, 900, 90, 10])
    ones = np.ones(4)

    def get_exponent(**target_kwargs) -> float:
        return choose_exponent(token_counts, ones, 10_000, MixTarget(**target_kwargs))

    weights = compute_sampling_weights(
        token_counts, get_exponent(entropy=1.5, max_epochs=999)
    )
    assert -sum(weight * log2(weight) for weight in weights) == pytest.approx(1.5)
    weights = compute_sampling_weights(
        token_counts, get_exponent(entropy=1.5, max_epochs=3)
    )
    assert max(10_000 * weights / token_counts) == pytest.approx(3)
    assert get_exponent(entropy=0.1) == 1 and get_exponent(
        entropy=5, max_epochs=999
    ) == pytest.approx(0)
    with pytest.raises(ValueError):
        MixTarget(evenness=2)


def test_each_source_fills_quota_with_full_epochs_and_one_partial_epoch(
    sized, either_scale
):
    mixture = mix_sources(sized, MixTarget(budget=50_000), col("tokens"))
    sources = mixture.sources.collect()
    draws = mixture.draws.collect()
    expected = compute_sampling_weights(
        np.array([row.tokens for row in sources]), mixture.exponent
    )
    assert [row.weight for row in sources] == pytest.approx(expected)
    assert max(row.quota / row.tokens for row in sources) == pytest.approx(4, abs=0.01)
    for source in sources:
        source_draws = [draw for draw in draws if draw.row.source == source.source]
        assert (
            abs(sum(draw.row.tokens for draw in source_draws) - 50_000 * source.weight)
            <= MAX_DOC_TOKENS / 2 + 1
        )
        assert len({(draw.row.doc_id, draw.epoch) for draw in source_draws}) == len(
            source_draws
        )
        draws_per_epoch = Counter(draw.epoch for draw in source_draws)
        full_epochs = range(source.quota // source.tokens)
        assert all(
            draws_per_epoch[epoch] == SOURCES[source.source] for epoch in full_epochs
        )
        first_half_tokens = sum(
            draw.row.tokens for draw in source_draws if draw.position < 0.5
        )
        assert first_half_tokens / source.quota == pytest.approx(0.5, abs=0.06)


def test_sampling_depends_on_seed_but_not_partitioning(sized):
    def collect_draws(df, seed: int):
        return to_multiset(
            mix_sources(df, tokens=col("tokens"), seed=seed).draws["row", "epoch"]
        )

    assert (
        collect_draws(sized, 1)
        == collect_draws(sized.repartition(5), 1)
        != collect_draws(sized, 2)
    )
    draws_df = mix_sources(sized, tokens=col("tokens")).draws.where(
        "row.source IS NULL"
    )
    ordered_ids = [
        row.doc_id
        for row in draws_df.orderBy("position").select("row.doc_id").collect()
    ]
    assert ordered_ids[:40] != ordered_ids[40:80] and sorted(
        ordered_ids[:40]
    ) == sorted(ordered_ids[40:80])


def test_samples_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, "a b", None, "s"),
        (1, "a b", None, "s"),
        (2, None, None, "s"),
        (3, "", None, "s"),
    ]
    rows += [(4, "w " * 499_996, None, "s"), (None, "w " * 500_000, None, None)]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (9, " ", None, "no words")])
    )
    upsampled_df = mix_sources(
        docs, MixTarget(max_epochs=2, budget=10**9)
    ).draws.select("row.*")
    assert to_multiset(upsampled_df) == to_multiset(
        with_conflicting_columns(documents(spark, rows * 2))
    )
    assert mix_sources(documents(spark, [])).draws.isEmpty()


def test_mixture_preserves_corpus_size_and_rebalances_sources(spark, sample_dir):
    original_tokens = Counter()
    sampled_tokens = Counter()
    for _, text, _, source, _ in read_rows(sample_dir, "documents"):
        original_tokens[source] += len(tokenize_words(text))
    for row in draw_mixture(spark, sample_dir).collect():
        sampled_tokens[row.source] += row.n_tokens
    assert sampled_tokens.total() == pytest.approx(original_tokens.total(), rel=0.02)
    assert np.std(list(sampled_tokens.values())) < 0.7 * np.std(
        list(original_tokens.values())
    )
