"""Secret detection using known patterns and statistical randomness tests.

Uses only built-in Spark functions. Texts are scanned once and never shuffled; only the matches are
shuffled, to aggregate them by document.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    exp,
    get,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    monotonically_increasing_id,
    position,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from smeltery.llm.corpus import select_ids_and_texts


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for detecting secrets.

    Matches are leftmost and non-overlapping, and count only if capture group `group` has at least
    `least_length` characters.
    """

    kind: str
    pattern: str
    least_length: int
    group: int = 0


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        least_length=12,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", least_length=18),
    SecretPattern("hex", "[0-9a-f]{16,}", least_length=16),
)
_CANDIDATE_PATTERN = SecretPattern(
    "random", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", least_length=20
)
_ALL_PATTERNS = (*KNOWN_PATTERNS, _CANDIDATE_PATTERN)

# Alphabets used to encode keys, smallest first. A string is assigned the first one that matches.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-" + digits + ascii_uppercase + "_" + ascii_lowercase,
}
# Numbers and single-case words are not treated as encoded strings, regardless of separators.
_SINGLE_CHAR_CLASS_REGEX = "^([0-9+/_-]+|[a-z+/_-]+|[A-Z+/_-]+)$"

# Model of how identifiers and paths differ from random strings. In order: their minimum index of
# coincidence, its minimum ratio to that of a uniform alphabet, the correlation between adjacent
# characters, and the relative standard deviation of their test scores.
_TEXT_COINCIDENCE = 0.05
_TEXT_EXCESS = 1.5
_TEXT_CORRELATION = 0.4
_TEXT_SCATTER = 1.5
# Above this sum of squared scores a string is not random, even if it does not resemble text either.
_MAX_MISFIT = 30.0

_DOCUMENT_COLUMNS = ("doc_id", "digest", "row")


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return each document's ``doc_id`` and secret ``spans``, ordered by start and then by kind.

    A span has a `kind`, a `start` and an exclusive `end` in code points. Spans from
    `KNOWN_PATTERNS` cover the whole match and are always reported. Spans of kind ``random`` also
    have an `encoding` and a `p_value` from `run_randomness_tests`. They are selected by the
    Benjamini-Hochberg procedure over each document's candidates, weighted by string length. A
    random span that overlaps a known-pattern match confirms that its value is not a placeholder.

    Null or empty texts have no spans. Every input row produces one output row, even if its id is
    null or duplicated. Texts are never truncated, and other columns are ignored.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("false_discovery_rate must lie between 0 and 1")
    matches = _locate_matches(select_ids_and_texts(docs))
    is_candidate = col("form") == _ALL_PATTERNS.index(_CANDIDATE_PATTERN)
    scored_matches = run_randomness_tests(
        matches.withColumn("string", when(is_candidate, col("match")))
    )
    flagged_matches = _control_false_discovery_rate(
        scored_matches, false_discovery_rate
    )

    length_checks = [
        F.length(regexp_extract("match", rule.pattern, rule.group)) >= rule.least_length
        for rule in KNOWN_PATTERNS
    ]
    is_secret = get(array(*length_checks), "form") | col("discovered")
    secret_span = when(is_secret, struct("start", "form", "end", "encoding", "p_value"))
    kinds = lit([rule.kind for rule in _ALL_PATTERNS])

    def to_output_span(span: Column) -> Column:
        fields = [
            span[name].alias(name) for name in ("start", "end", "encoding", "p_value")
        ]
        return struct(kinds[span["form"]].alias("kind"), *fields)

    spans = transform(sort_array(collect_list(secret_span)), to_output_span)
    return (
        flagged_matches.groupBy(*_DOCUMENT_COLUMNS)
        .agg(spans.alias("spans"))
        .select("doc_id", "spans")
    )


def _locate_matches(texts: DataFrame) -> DataFrame:
    """Return one row per pattern match, or one row with null match fields for a text with none.

    Spark does not expose match offsets, so they are computed as a running sum of match and gap
    lengths.
    """
    extracted = texts.withColumns(
        {
            rule.kind: regexp_extract_all("text", lit(rule.pattern), 0)
            for rule in _ALL_PATTERNS
        }
    ).withColumns({"digest": xxhash64("text"), "row": monotonically_increasing_id()})

    def zip_matches_with_gaps(rule: SecretPattern) -> Column:
        gaps = F.slice(split("text", rule.pattern), 1, size(rule.kind))
        pairs = arrays_zip(col(rule.kind).alias("match"), gaps.alias("gap"))
        matches = transform(
            pairs,
            lambda pair, index: struct(
                lit(_ALL_PATTERNS.index(rule)).alias("form"),
                index.alias("place"),
                F.length(pair["gap"]).alias("gap"),
                pair["match"].alias("match"),
            ),
        )
        return when(size(rule.kind) > 0, matches).otherwise(array())

    # The row id only distinguishes duplicates. It can change on retry, so never partition by it.
    matches = extracted.select(
        *_DOCUMENT_COLUMNS,
        inline_outer(concat(*map(zip_matches_with_gaps, _ALL_PATTERNS)))
    ).repartition("doc_id", "digest")
    match_window = Window.partitionBy(*_DOCUMENT_COLUMNS, "form").orderBy("place")
    return matches.withColumn(
        "end", F.sum(col("gap") + F.length("match")).over(match_window)
    ).withColumn("start", col("end") - F.length("match"))


def run_randomness_tests(df: DataFrame) -> DataFrame:
    """Detect the ``encoding`` of the ``string`` column and test its values for randomness.

    Strings must have at least two characters. Adds three scores that are approximately standard
    normal for random strings and positive for text: ``chi_squared`` for non-uniform character
    frequencies, ``runs`` for too few transitions between the alphabet's lower and upper half, and
    ``serial`` for correlation between adjacent characters. ``p_value`` is the probability that an
    identifier or path of the same length scores at least as low. All are null if no encoding
    matches.
    """
    string = col("string")
    encoding_matches = [
        when(btrim(string, lit(alphabet)) == "", name)
        for name, alphabet in ENCODINGS.items()
    ]
    alphabets = create_map(*[lit(part) for pair in ENCODINGS.items() for part in pair])
    alphabet = col("_alphabet")
    length = F.length(string).cast("double")
    radix = F.length(alphabet).cast("double")
    num_pairs = length - 1

    def standardise(char: Column) -> Column:
        return (position(char, alphabet) - (radix + 1) / 2) / sqrt(
            (radix * radix - 1) / 12
        )

    def count_occurrences(char: Column) -> Column:
        return length - F.length(replace(string, char))

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    adjacent_values = [
        F.slice("_values", start, size("_values") - 1) for start in (1, 2)
    ]
    squared_counts = sum_array(
        transform(split(alphabet, ""), lambda char: count_occurrences(char) ** 2)
    )
    chi_stddev = sqrt(2 * (radix - 1) * num_pairs / length)
    sign_changes = array_size(F.filter("_products", lambda product: product < 0))
    scores = {
        "chi_squared": (radix * squared_counts / length - length - (radix - 1))
        / chi_stddev,
        "runs": (num_pairs - 2 * sign_changes) / sqrt(num_pairs),
        "serial": sum_array(col("_products")) / sqrt(num_pairs),
    }
    excess_coincidence = greatest(radix * _TEXT_COINCIDENCE, lit(_TEXT_EXCESS)) - 1
    expected_text_scores = {
        "chi_squared": excess_coincidence * num_pairs / chi_stddev,
        "runs": _TEXT_CORRELATION * sqrt(num_pairs),
        "serial": _TEXT_CORRELATION * sqrt(num_pairs),
    }
    chars = split(when(isnotnull(alphabet), string), "")
    return (
        df.withColumn(
            "encoding",
            when(~string.rlike(_SINGLE_CHAR_CLASS_REGEX), coalesce(*encoding_matches)),
        )
        .withColumn("_alphabet", alphabets[col("encoding")])
        .withColumn("_values", transform(chars, standardise))
        .withColumn(
            "_products", zip_with(*adjacent_values, lambda left, right: left * right)
        )
        .withColumns(scores)
        .withColumn("p_value", _combined_p_value(expected_text_scores))
        .drop("_alphabet", "_values", "_products")
    )


def _combined_p_value(expected_scores: dict[str, Column]) -> Column:
    """Combine the scores with Stouffer's method, weighting each by its power at this length."""
    expected_combined = sqrt(
        sum(weight * weight for weight in expected_scores.values())
    )
    combined = (
        sum(weight * col(name) for name, weight in expected_scores.items())
        / expected_combined
    )
    z_score = (combined - expected_combined) / _TEXT_SCATTER
    # Logistic approximation of the normal CDF, accurate to 0.0002.
    p_value = 1 / (1 + exp(-1.5976 * z_score - 0.07056 * z_score**3))
    sum_of_squares = sum(col(name) ** 2 for name in expected_scores)
    return when(sum_of_squares > _MAX_MISFIT, 1.0).otherwise(p_value)


def _control_false_discovery_rate(scored_matches: DataFrame, rate: float) -> DataFrame:
    """Flag significant matches as ``discovered`` using length-weighted Benjamini-Hochberg."""
    doc_window = Window.partitionBy(*_DOCUMENT_COLUMNS)
    length = when(isnotnull("p_value"), F.length("string"))
    weighted_p = col("weighted")
    rank = count(weighted_p).over(doc_window.orderBy(weighted_p))
    return (
        scored_matches.withColumn(
            "weighted", col("p_value") * F.sum(length).over(doc_window) / length
        )
        .withColumn("passing", when(weighted_p <= rate * rank, weighted_p))
        .withColumn("discovered", weighted_p <= F.max("passing").over(doc_window))
    )
