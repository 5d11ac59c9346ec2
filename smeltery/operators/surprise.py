"""Text anomaly scores relative to the rest of the corpus: character surprisal and word support."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract_all,
    right,
    sqrt,
    substring,
    when,
)

from smeltery.functions.text import strip_accents
from smeltery.operators.skew import lookup_join
from smeltery.sources.scratch import materialize

_START, _END = "\x02\x02", "\x03"

# A context's own counts outweigh the lower-order estimate once it occurs this many times.
_PRIOR_WEIGHT = 5.0

# The prior probability of a character before any observations.
_UNSEEN_SMOOTHING = 1e-3

# Words under three letters are initials or connectives. The last four letters form a word's suffix.
_WORD, _ENDING_LETTERS = "[A-Z]{3,}", 4


def with_surprisal(df: DataFrame, text_col: str, learn_from: Column) -> DataFrame:
    """Add `surprise`, each text's bits per character under a trigram model. Texts must be distinct.

    The model is trained on rows where `learn_from` is true. Each text counts a trigram once and is
    scored leave-one-out, so junk can't lower its score through repetition. Bits are averaged as a
    root mean square, so a single corrupted span still stands out in a long text.
    """
    texts = materialize(df.withColumn("_id", monotonically_increasing_id())).rows
    padded = concat(lit(_START), text_col, lit(_END))
    trigrams = array_distinct(regexp_extract_all(padded, lit("(?s)(?=(...))."), 1))
    occurrences = texts.select(
        "_id", learn_from.alias("learned"), explode(trigrams).alias("trigram")
    )
    model = materialize(_fit_trigram_costs(occurrences))
    cost = when(col("learned"), col("cost_left_out")).otherwise(col("cost"))
    scores = (
        lookup_join(occurrences, model.rows, ["trigram"], table_rows=model.count)
        .groupBy("_id")
        .agg((sqrt(avg(cost * cost)) / 1000).alias("surprise"))
    )
    return texts.join(scores, "_id").drop("_id")


def with_word_support(df: DataFrame, text_col: str) -> DataFrame:
    """Add `word_support`, the minimum support among a text's words, or null if it has no words.

    Texts must be distinct and uppercase. A word's support is the number of other texts containing
    it plus the number of other words with its suffix, since names reuse both words and suffixes.
    """
    words = array_distinct(
        regexp_extract_all(strip_accents(col(text_col)), lit(_WORD), 0)
    )
    occurrences = df.select(text_col, explode(words).alias("word"))
    suffix = right("word", lit(_ENDING_LETTERS))
    word_counts = materialize(
        occurrences.groupBy("word").count().withColumn("ending", suffix)
    ).rows
    suffixes = materialize(word_counts.groupBy("ending").agg(count("*").alias("words")))
    word_support = materialize(
        lookup_join(
            word_counts, suffixes.rows, ["ending"], table_rows=suffixes.count
        ).select("word", (col("count") + col("words") - 2).alias("support"))
    )
    min_support = (
        lookup_join(
            occurrences, word_support.rows, ["word"], table_rows=word_support.count
        )
        .groupBy(text_col)
        .agg(F.min("support").alias("word_support"))
    )
    return df.join(min_support, text_col, "left")


def _fit_trigram_costs(occurrences: DataFrame) -> DataFrame:
    """Compute the surprisal of each trigram's last character, with bigram and unigram smoothing.

    Costs are rounded to whole millibits, so their sums are order-independent. The windows run over
    distinct trigrams, whose number is bounded by the alphabet rather than the corpus size.
    """
    counts = materialize(
        occurrences.groupBy("trigram").agg(count_if("learned").alias("count")),
        total=F.sum("count"),
    )

    def count_by(start: int, length: int) -> Column:
        return F.sum("count").over(
            Window.partitionBy(substring("trigram", start, length))
        )

    def cost(left_out: int) -> Column:
        probability = lit(_UNSEEN_SMOOTHING)
        for ngram_col, context_col in (("z", "all"), ("yz", "y"), ("count", "xy")):
            smoothed_count = col(ngram_col) - left_out + _PRIOR_WEIGHT * probability
            probability = smoothed_count / (col(context_col) - left_out + _PRIOR_WEIGHT)
        return F.round(-1000 * log2(probability))

    # Marginal counts for a trigram xyz, summed over all trigrams that share the named characters.
    marginals = {
        "z": count_by(3, 1),
        "yz": count_by(2, 2),
        "y": count_by(2, 1),
        "xy": count_by(1, 2),
    }
    return counts.rows.withColumns(
        {**marginals, "all": lit(counts.figures["total"])}
    ).select(
        "trigram",
        cost(left_out=0).alias("cost"),
        cost(left_out=1).alias("cost_left_out"),
    )
