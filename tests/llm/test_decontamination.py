"""Tests for benchmark decontamination, using synthetic questions injected into documents."""

import pytest

from smeltery.llm.corpus import CORPUS_SCHEMAS
from smeltery.llm.decontamination import (
    decontaminate,
    find_occurrences,
    mark_contamination,
)
from smeltery.llm.queries import flag_benchmark_leaks
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset, make_df, read_rows

TEMPLATE = (
    "{0} walks {3} {6} to the market and buys {4} ripe melons for {1}. On the way home {2} drops "
    "{5} of them into a ditch. How many can {7} still give {1} in the late evening?"
)
QUESTION = TEMPLATE.format("Anna", "Tom", "Anna", "12", "7", "two", "miles", "she")
TEMPLATE_VARIANT = TEMPLATE.format(
    "João Silva", "Li", "João Silva", "3.5", "twenty one", "4", "km", "he"
)
INCONSISTENT_VARIANT = TEMPLATE.format("Omar", "Li", "Zoe", "3", "9", "4", "km", "he")
SHORT_QUESTION = "Name the largest desert on earth."
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, SHORT_QUESTION),
    (2, SHORT_QUESTION),
    (3, None),
    (4, ""),
    (5, "too short"),
    (9, QUESTION),
]


def make_contaminated_text(passage: str, seed: int = 0, words: int = 60) -> str:
    return f"{generate_text(words, seed)} {passage} {generate_text(20, seed + 1)}"


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        make_df(spark, CORPUS_SCHEMAS["benchmark"], BENCHMARK_ITEMS)
    )


def test_flags_benchmark_item_variants_but_not_clean_documents(
    spark, benchmark, either_scale
):
    cases = [
        (make_contaminated_text(QUESTION), 1, "verbatim"),
        (make_contaminated_text(QUESTION.upper().replace(" ", "!!\n")), 1, "verbatim"),
        (make_contaminated_text(QUESTION.replace(" ", "$$% | ")), 1, "verbatim"),
        (make_contaminated_text(QUESTION.title()), 1, "verbatim"),
        (make_contaminated_text(QUESTION[:110]), 1, "verbatim"),
        (
            make_contaminated_text(QUESTION.replace("On the", "On, well, the")),
            1,
            "verbatim",
        ),
        (make_contaminated_text(SHORT_QUESTION, words=700_000), 2, "verbatim"),
        (make_contaminated_text(TEMPLATE_VARIANT), 1, "reparameterised"),
        (
            make_contaminated_text(
                QUESTION.lower().replace("7", "8").replace("two", "5")
            ),
            1,
            "reparameterised",
        ),
        (
            make_contaminated_text(TEMPLATE_VARIANT)
            + make_contaminated_text(TEMPLATE_VARIANT.replace("João", "Eva")),
            1,
            "reparameterised",
        ),
        *[
            (text, None, None)
            for text in (
                make_contaminated_text(INCONSISTENT_VARIANT),
                make_contaminated_text(QUESTION[:50]),
            )
        ],
        *[
            (text, None, None)
            for text in (
                None,
                "",
                "too short",
                "1 2 3 Anna 4 km",
                make_contaminated_text(""),
            )
        ],
        *[(text, None, None) for text in ("Name the largest", "desert on earth.")],
    ]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    ).coalesce(2)
    result_df = mark_contamination(with_conflicting_columns(docs_df), benchmark)
    assert to_multiset(
        result_df["doc_id", "contaminated", "n_items", "item_id", "leak"]
    ) == to_multiset(
        (doc_id, bool(item_id), {None: 0, 1: 2, 2: 1}[item_id], item_id, leak_type)
        for doc_id, (_, item_id, leak_type) in enumerate(cases)
    )


def test_inconsistent_slot_values_lower_consistency_but_not_coverage(spark, benchmark):
    docs_df = documents(
        spark,
        [
            (1, make_contaminated_text(TEMPLATE_VARIANT)),
            (2, make_contaminated_text(INCONSISTENT_VARIANT)),
        ],
    )
    occurrences = (
        find_occurrences(docs_df, benchmark.where("item_id = 1"))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.first_token, row.coverage) for row in occurrences] == [
        (60, 1.0),
        (60, 1.0),
    ]
    assert [row.consistency for row in occurrences] == [1.0, 3 / 4]


def test_decontaminate_preserves_clean_rows_and_all_columns(spark, benchmark):
    clean_rows = [(1, None), (2, "clean"), (2, "clean"), (None, "no id")]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (3, QUESTION), (3, QUESTION)])
    )
    expected_df = with_conflicting_columns(documents(spark, clean_rows))
    assert to_multiset(decontaminate(docs_df, benchmark)) == to_multiset(expected_df)
    assert to_multiset(decontaminate(docs_df, benchmark.where("false"))) == to_multiset(
        docs_df
    )
    assert decontaminate(documents(spark, []), benchmark).isEmpty()


def test_flagged_documents_match_ngram_overlap_reference(spark, sample_dir):
    def extract_ngrams(text: str) -> set:
        words = "".join(
            char if char.isalnum() else " " for char in text.casefold()
        ).split()
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for _, text in read_rows(sample_dir, "benchmark"))
    )
    rows = read_rows(sample_dir, "documents")
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text, *_ in rows
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 10
    assert to_multiset(
        flag_benchmark_leaks(spark, sample_dir)["doc_id", "contaminated"]
    ) == to_multiset(expected)
