"""Temperature-based sampling of data sources.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 preserves
the original distribution and 0 makes it uniform. The weights determine a token quota per source,
which is filled by full epochs over the source followed by one partial epoch.

Each epoch uses a different permutation of a source's document blocks, so a single cutoff per source
defines the partial epoch. The documents themselves are never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from smeltery.llm.corpus import lookup_stored, lot, materialize_step
from smeltery.sources.scratch import MaterializedResult

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Target settings for a mixture. The epoch limit takes precedence over the entropy target.

    Attributes:
        entropy: target entropy of the weights, in bits.
        evenness: if `entropy` is unset, interpolates the target between the entropy of the
            original distribution (0) and that of the uniform distribution (1).
        max_epochs: maximum number of passes over any source.
        budget: number of tokens to sample; defaults to the total token count.
    """

    entropy: float | None = None
    evenness: float = 0.75
    max_epochs: float = 4.0
    budget: int | None = None

    def __post_init__(self) -> None:
        if (
            not 0 <= self.evenness <= 1
            or self.max_epochs <= 0
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "evenness must lie in [0, 1], max_epochs be > 0 and budget >= 0"
            )


@dataclass(frozen=True)
class Mixture:
    """The result of `mix_sources`.

    Attributes:
        exponent: the inverse temperature.
        sources: one row per ``source`` with tokens, giving ``tokens``, ``weight`` and ``quota``.
        draws: one row each time a document is sampled, with the document as the struct ``row``, its
            zero-based ``epoch``, its source's ``weight``, and a ``position`` between 0 and 1. When
            sorted by position, any contiguous range contains the sources in proportion to weight.
    """

    exponent: float
    sources: DataFrame
    draws: DataFrame


def count_words(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Sample documents so that each ``source`` matches its weight to within half a document.

    `tokens` is a document's token count and defaults to its word count. Null texts and null or
    negative counts are treated as zero tokens. Such documents are sampled with their neighbours,
    but a source with no tokens is skipped. A null source is treated as its own source. Rows of one
    source with the same ``doc_id``, including null, are sampled together. The result is independent
    of the partitioning of `docs`, all columns are preserved regardless of their names, and empty
    input produces no samples.
    """
    token_count = greatest(
        (count_words("text") if tokens is None else tokens).cast("bigint"), lit(0)
    )
    # Wrap the source in a struct to make the join key null-safe.
    key_cols = [struct("source").alias("key"), lot(lit(seed), "doc_id").alias("lot")]
    doc_sizes = materialize_step(docs.select(*key_cols, token_count.alias("size")))
    source_totals = materialize_step(
        doc_sizes.rows.groupBy("key")
        .agg(F.sum("size").alias("tokens"), count("*").alias("documents"))
        .where("tokens > 0")
    )
    exponent, quotas = _compute_quotas(source_totals.rows, target)
    sampling_plan = _find_cutoffs(doc_sizes.rows, materialize_step(quotas))
    doc_sizes.folder.remove()

    whole_epochs = col("whole_epochs")
    cutoff = col("cut_off")
    samples = (
        lookup_stored(
            docs.select(*key_cols, struct("*").alias("row")), sampling_plan, "key"
        )
        .withColumn("epoch", explode(sequence(lit(0).cast("bigint"), whole_epochs)))
        .withColumn("place", _position_in_epoch(col("epoch")))
        .where((col("epoch") < whole_epochs) | (col("place") <= cutoff))
    )
    offset = col("epoch") * col("blocks") + col("place")
    end_offset = whole_epochs * col("blocks") + coalesce(cutoff, lit(0))
    return Mixture(
        exponent,
        sampling_plan.rows.select("key.source", "tokens", "weight", "quota"),
        samples.select(
            "row", "epoch", "weight", try_divide(offset, end_offset).alias("position")
        ),
    )


def choose_exponent(
    tokens: np.ndarray, source_counts: np.ndarray, budget: float, target: MixTarget
) -> float:
    """Return the largest exponent meeting the entropy target, raised if the epoch limit requires.

    `source_counts` is the number of sources of each size in `tokens`. The entropy and the smallest
    source's epoch count both decrease as the exponent grows, so each bound is found by bisection.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (source_counts @ tokens**exponent)

    def compute_entropy(exponent: float) -> float:
        return -source_counts @ (
            compute_weights(exponent) * np.log2(compute_weights(exponent))
        )

    def compute_max_epochs(exponent: float) -> float:
        return np.max(budget * compute_weights(exponent) / tokens)

    target_entropy = target.entropy
    if target_entropy is None:
        target_entropy = compute_entropy(1) + target.evenness * (
            compute_entropy(0) - compute_entropy(1)
        )
    return max(
        _bisect_decreasing(compute_entropy, target_entropy),
        _bisect_decreasing(compute_max_epochs, target.max_epochs),
    )


def _bisect_decreasing(func: Callable[[float], float], threshold: float) -> float:
    """Return the smallest x in [0, 1] where decreasing `func` is <= `threshold`, or 1 if none."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if func(middle) <= threshold else (middle, high)
    return high


def _compute_quotas(
    source_totals: DataFrame, target: MixTarget
) -> tuple[float, DataFrame]:
    """Return the exponent and a DataFrame of each source's weight, quota and block count."""
    # Safe to collect: sources totalling n tokens have fewer than sqrt(2n) distinct sizes.
    histogram = sorted(source_totals.groupBy("tokens").count().collect()) or [(1, 1)]
    tokens, source_counts = np.array(histogram, np.float64).T
    total_tokens = float(source_counts @ tokens)
    budget = min(
        total_tokens if target.budget is None else target.budget,
        target.max_epochs * total_tokens,
    )
    exponent = choose_exponent(tokens, source_counts, budget, target)
    weight = col("tokens") ** exponent / float(source_counts @ tokens**exponent)
    # Use about sqrt(n) blocks of sqrt(n) documents to keep both running-sum windows small.
    num_blocks = F.pow(2.0, ceil(log2("documents") / 2)).cast("bigint")
    return exponent, (
        source_totals.withColumns({"weight": weight, "blocks": num_blocks})
        .withColumn("quota", F.round(col("weight") * budget).cast("bigint"))
        .withColumn("whole_epochs", expr("quota div tokens"))
    )


def _position_in_epoch(epoch: Column) -> Column:
    """Return a document's position in an epoch: its permuted block index plus a fractional offset.

    The block count is a power of two, so any odd stride yields a permutation.
    """
    num_blocks = col("blocks")
    stride = pmod(xxhash64("key", epoch, lit("stride")), num_blocks).bitwiseOR(1)
    shift = pmod(xxhash64("key", epoch, lit("shift")), num_blocks)
    return pmod(floor(col("lot") * num_blocks) * stride + shift, num_blocks) + lot(
        "lot", epoch
    )


def _find_cutoffs(
    doc_sizes: DataFrame, quotas: MaterializedResult
) -> MaterializedResult:
    """Add each source's cutoff: the position of the last document in its partial epoch, if any.

    A running sum over blocks finds the block where the quota is exhausted. A second one within that
    block finds the last document with at least half of its tokens inside the quota.
    """
    positioned_docs = (
        lookup_stored(doc_sizes, quotas, "key")
        .withColumn("left", col("quota") % col("tokens"))
        .where("left > 0")
        .withColumn("place", _position_in_epoch(col("whole_epochs")))
        .select("key", "left", "size", "place", floor("place").alias("turn"))
    )

    def compute_remaining_quota(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy("key", "left", order_col).agg(F.sum("size").alias("size"))
        preceding_tokens = F.sum("size").over(
            Window.partitionBy("key").orderBy(order_col)
        ) - col("size")
        return totals.withColumn("left", col("left") - preceding_tokens)

    cutoff_blocks = materialize_step(
        compute_remaining_quota(positioned_docs, "turn")
        .where("left >= 0 AND left < size")
        .select("key", "turn", "left")
    )
    block_docs = lookup_stored(
        positioned_docs.drop("left"), cutoff_blocks, "key", "turn"
    ).where("left >= 0")
    candidate_cutoff = when(2 * col("left") >= col("size"), col("place")).otherwise(
        floor("place")
    )
    cutoffs = (
        compute_remaining_quota(block_docs, "place")
        .groupBy("key")
        .agg(F.max(candidate_cutoff).alias("cut_off"))
    )
    return materialize_step(quotas.rows.join(cutoffs, "key", "left"))
