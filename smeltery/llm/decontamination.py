"""Detect benchmark items in documents, including copies with different numbers, names or units.

Documents and items are split into token windows, both verbatim and templated, and joined on the
window hash. A bounded-size Bloom filter drops non-matching windows during the scan, and texts are
never shuffled. The windows of each occurrence then determine how much of the item is covered and
whether its slots were substituted consistently, with one new value for each original value.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    collect_set,
    count_distinct,
    count_if,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    nvl,
    sequence,
    size,
    struct,
    when,
)

from smeltery.llm.arrays import slice_text_batches
from smeltery.llm.corpus import (
    select_ids_and_texts,
    lookup_stored,
    materialize_step,
    sanitize_text,
    join_doc_results,
)
from smeltery.llm.groups import Batches
from smeltery.llm.templates import iter_symbol_sequences
from smeltery.sources.scratch import MaterializedResult

_WINDOW_SCHEMA = (
    "window bigint, id {}, first bigint, last bigint, width bigint, slots array<bigint>"
)
_MAX_BLOOM_FILTER_WORDS = 1 << 21
# A hash's low bits select a filter word. The six bits at each shift select one bit in that word.
_BLOOM_FILTER_SHIFTS = (58, 52, 46, 40)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for classifying a benchmark item as leaked.

    Attributes:
        window: window size in words and placeholders. A shorter item forms a single window.
        least_words: minimum number of words per window. Items with fewer never match.
        least_coverage: minimum fraction of an item's tokens that matching windows must cover.
        enough_tokens: number of covered tokens that is sufficient regardless of `least_coverage`.
        least_consistency: minimum fraction of slot values that must be substituted one-to-one.
    """

    window: int = 8
    least_words: int = 5
    least_coverage: float = 0.5
    enough_tokens: int = 13
    least_consistency: float = 0.85

    def __post_init__(self) -> None:
        if not 0 < self.least_words <= self.window:
            raise ValueError("least_words must lie between 1 and the window")


def find_occurrences(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per location where a document shares windows with a benchmark item.

    `benchmark` needs ``item_id`` and ``text`` columns. The result has ``doc_id``, ``item_id``, the
    ``first_token`` in the document, item ``coverage``, slot ``consistency`` and the ``leak`` type:
    ``verbatim``, ``reparameterised``, or null if coverage is too low or the substitutions conflict.
    """
    item_windows = materialize_step(
        _build_item_windows(benchmark, rule), widths=collect_set("width")
    )
    doc_windows = _find_candidate_windows(
        select_ids_and_texts(docs), item_windows, rule
    )
    matches = (
        lookup_stored(materialize_step(doc_windows).rows, item_windows, "window")
        .where(isnotnull("item_tokens"))
        .withColumn("shift", col("position") - col("first"))
    )
    # Windows belong to the same occurrence if few tokens were inserted or deleted between them.
    by_shift = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    is_new = col("shift") - lag("shift").over(by_shift) > rule.window
    token_positions = sequence("first", "last")
    replacements = arrays_zip(col("slots").alias("old"), col("filled").alias("new"))

    def collect_distinct(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    def has_min_coverage(count_col: str) -> Column:
        min_tokens = rule.least_coverage * col("item_tokens")
        return col(count_col) >= least(min_tokens, lit(rule.enough_tokens))

    occurrences = (
        matches.withColumn("is_new", is_new)
        .withColumn("occurrence", count_if("is_new").over(by_shift))
        .groupBy("doc_id", "item_id", "item_tokens", "occurrence")
        .agg(
            F.min("position").alias("first_token"),
            size(collect_distinct(token_positions)).alias("covered"),
            size(
                collect_distinct(when(col("slots") == col("filled"), token_positions))
            ).alias("unchanged"),
            collect_distinct(replacements).alias("replaced"),
        )
        .withColumn("consistency", _replacement_consistency(col("replaced")))
    )
    is_consistent = col("consistency") >= rule.least_consistency
    is_reparameterised = (
        has_min_coverage("covered")
        & is_consistent
        & (col("unchanged") < col("covered"))
    )
    leak_type = when(is_reparameterised, "reparameterised").when(
        has_min_coverage("unchanged"), "verbatim"
    )
    coverage = (col("covered") / col("item_tokens")).alias("coverage")
    return occurrences.select(
        "doc_id",
        "item_id",
        "first_token",
        coverage,
        "consistency",
        leak_type.alias("leak"),
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the leaked item count ``n_items``.

    ``item_id``, ``leak`` and ``coverage`` describe the item with the highest coverage, with ties
    broken by smallest id. Null or empty texts and items never match, nor do rows with a null id.
    Rows with the same id get the same result, and duplicate items count once. Texts are searched in
    full regardless of length, other columns are ignored, and an empty benchmark flags no documents.
    """
    return join_doc_results(
        docs, _find_contaminated_docs(docs, benchmark, rule)
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        nvl("n_items", lit(0)).alias("n_items"),
        "item_id",
        "leak",
        nvl("coverage", lit(0.0)).alias("coverage"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the documents that `mark_contamination` flags, preserving all input columns."""
    joined = join_doc_results(docs, _find_contaminated_docs(docs, benchmark, rule))
    return joined.where(isnull("n_items")).select("row.*")


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> MaterializedResult:
    leaks = find_occurrences(docs, benchmark, rule).where(isnotnull("leak"))
    best_match = F.min(struct(-col("coverage"), "item_id", "leak", "coverage")).alias(
        "best"
    )
    n_items = count_distinct(struct("item_id")).alias("n_items")
    per_document = leaks.groupBy("doc_id").agg(n_items, best_match)
    return materialize_step(per_document.select("doc_id", "n_items", "best.*"))


def _replacement_consistency(replacements: Column) -> Column:
    """Compute the fraction of distinct replacements that don't conflict, or 1 for an empty array.

    Names and units must map one-to-one, and are scored separately so that numbers can't dilute
    their conflicts. Numbers can be equal by chance, so many-to-one mappings are allowed and
    one-to-many mappings incur half the penalty.
    """

    def duplicate_ratio(pairs: Column, field: str, all_pairs: Column) -> Column:
        num_duplicates = size(pairs) - size(array_distinct(pairs[field]))
        return num_duplicates / greatest(size(all_pairs), lit(1))

    number_pairs = F.filter(replacements, lambda pair: pair["old"] < 0)
    word_pairs = F.filter(replacements, lambda pair: pair["old"] >= 0)
    word_penalty = duplicate_ratio(word_pairs, "old", word_pairs) + duplicate_ratio(
        word_pairs, "new", word_pairs
    )
    return greatest(
        1 - word_penalty - duplicate_ratio(number_pairs, "old", replacements) / 2,
        lit(0.0),
    )


def _build_item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Build all item windows, adding lowercased variants to match text with uncapitalized names."""

    def extract_windows(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            for sequences in (
                *iter_symbol_sequences(batch["text"]),
                *iter_symbol_sequences(pc.utf8_lower(batch["text"])),
            ):
                fields = [batch["item_id"], np.diff(sequences.offsets)]
                item_metadata = pa.StructArray.from_arrays(
                    fields, ["item_id", "item_tokens"]
                )
                for width in range(rule.least_words, rule.window + 1):
                    hashes = sequences.hashes(width)
                    is_short = width < rule.window
                    starts = (
                        sequences.texts_of_length(width)
                        if is_short
                        else np.arange(len(hashes))
                    )
                    yield sequences.describe(
                        item_metadata, starts, hashes, width, rule.least_words
                    )

    schema = _WINDOW_SCHEMA.format("struct<item_id: bigint, item_tokens: bigint>")
    items = benchmark.select(
        col("item_id").cast("bigint").alias("item_id"), sanitize_text()
    )
    return (
        items.mapInArrow(extract_windows, schema)
        .select("*", "id.*")
        .drop("id")
        .distinct()
    )


def _find_candidate_windows(
    texts: DataFrame, item_windows: MaterializedResult, rule: ContaminationRule
) -> DataFrame:
    """Return the document windows that pass the Bloom filter."""
    bloom = _build_bloom_filter(item_windows)
    widths = sorted(item_windows.figures["widths"])

    def probe_bloom_filter(hashes: np.ndarray) -> np.ndarray:
        words = bloom[hashes.view(np.int64) & (len(bloom) - 1)]
        starts = np.flatnonzero(words)
        for shift in _BLOOM_FILTER_SHIFTS:
            starts = starts[
                (words[starts] >> (hashes[starts] >> shift & 63) & 1).astype(bool)
            ]
        return starts

    def extract_windows(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            for sequences in iter_symbol_sequences(batch["text"]):
                for width in widths:
                    hashes = sequences.hashes(width)
                    starts = probe_bloom_filter(hashes)
                    yield sequences.describe(
                        batch["doc_id"], starts, hashes, width, rule.least_words
                    )

    return texts.mapInArrow(
        extract_windows, _WINDOW_SCHEMA.format("bigint")
    ).selectExpr("window", "id AS doc_id", "first AS position", "slots AS filled")


def _build_bloom_filter(item_windows: MaterializedResult) -> np.ndarray:
    """Build a Bloom filter of up to 16 MB. A huge benchmark only raises the false positive rate."""
    num_words = min(1 << (8 * item_windows.count).bit_length(), _MAX_BLOOM_FILTER_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {n}) & 63))"
        for n in _BLOOM_FILTER_SHIFTS
    )
    words = item_windows.rows.groupBy(col("window").bitwiseAND(num_words - 1)).agg(
        bit_or(expr(mask_expr))
    )
    indices, values = (column.to_numpy() for column in words.toArrow().columns)
    bloom = np.zeros(num_words, np.uint64)
    bloom[indices] = values.view(np.uint64)
    return bloom
