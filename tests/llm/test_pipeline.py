"""End-to-end tests for the corpus pipeline on synthetic documents."""

import pytest

import corpus_pipeline
from smeltery.llm.corpus import CORPUS_SCHEMAS
from smeltery.sources.inputs import input_path
from smeltery.sources.scratch import materialize
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset, make_df

BENCHMARK_ITEM = generate_text(30, 7000)
CLEAN_DOCS = [
    (n, generate_text(100, n, lang), lang, "large" if n % 5 else None)
    for n, lang in enumerate(["xa", "xb"] * 30)
]
MIXED_LANGUAGE_TEXT = f"{generate_text(50, 1, 'xb')} {generate_text(50, 2, 'xa')}"
UNKNOWN_LANGUAGE_DOCS = [(100, None), (101, ""), (102, MIXED_LANGUAGE_TEXT)]
DUPLICATE_DOCS = [
    CLEAN_DOCS[3],
    (110, CLEAN_DOCS[0][1].title()),
    (111, f"{CLEAN_DOCS[2][1]} kati"),
]
CONTAMINATED_DOCS = [(120, f"{generate_text(300_000, 120)} {BENCHMARK_ITEM}")]


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    benchmark_df = make_df(spark, CORPUS_SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(input_path(tmp_path, "benchmark"))
    return str(tmp_path)


def test_each_stage_outputs_expected_rows_and_preserves_columns(spark, corpus_dir):
    docs = with_conflicting_columns(
        documents(
            spark,
            CLEAN_DOCS + UNKNOWN_LANGUAGE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        )
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)).rows)
    _, language_filtered, deduplicated, decontaminated, mixed, tokenized = (
        to_multiset(df.select("doc_id")) for df in results
    )
    assert all(df.dtypes == docs.dtypes for df in results[:-1])
    assert language_filtered == to_multiset(
        row[:1] for row in CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert deduplicated == to_multiset(
        row[:1] for row in CLEAN_DOCS + CONTAMINATED_DOCS
    )
    assert decontaminated == to_multiset(row[:1] for row in CLEAN_DOCS)
    assert mixed.keys() < decontaminated.keys() and mixed.total() == len(CLEAN_DOCS)
    assert sum(count for (n,), count in mixed.items() if n % 5 == 0) > 18
    assert tokenized == mixed


@pytest.mark.parametrize("rows", [[], [(None, "ka ti mo"), (1, "ru ne", None, "s")]])
def test_pipeline_handles_empty_or_unlabelled_input(spark, corpus_dir, rows):
    documents(spark, rows).write.parquet(input_path(corpus_dir, "documents"))
    assert to_multiset(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id")
    ) == to_multiset(r[:1] for r in rows)
