"""Count-based models for state prediction, name anomaly detection and load volume forecasting.

Each model is itself a table, trained by aggregation and applied by a join.
"""

import json
import logging
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    datediff,
    desc,
    from_json,
    greatest,
    least,
    length,
    lit,
    log1p,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from smeltery.datasets import MUNICIPIOS
from smeltery.functions.labels import first_matching_label
from smeltery.functions.text import is_garbled, strip_accents
from smeltery.operators.grouping import summarize
from smeltery.operators.ordering import add_row_numbers
from smeltery.operators.skew import lookup_join
from smeltery.operators.surprise import with_surprisal, with_word_support
from smeltery.plans.register import (
    LoadCalendar,
    clean_rows,
    has_known_state,
    has_name,
    silver_rows,
)
from smeltery.sources.inputs import read_input
from smeltery.sources.scratch import materialize

log = logging.getLogger(__name__)

# Words commonly entered in a name field when testing a form.
PLACEHOLDER_WORDS = ("DUMMY", "EXAMPLE", "EXEMPLO", "TEST", "TESTE")


@dataclass(frozen=True)
class StateModel:
    """Naive Bayes classifier that predicts a record's state from its two-digit id prefix and name.

    The prefix usually determines the state, and the name decides when the id is missing. Values
    not seen in training leave the priors unchanged.

    Attributes:
        shares: each state's prior (share of training rows). All lists here use this state order.
        chances: the probability of each state, given an id prefix.
        lifts: for each name, the states in which it occurs, identified by their index `place`. The
            name multiplies each such state's probability by one plus its `lift`.
    """

    shares: Mapping[str, float]
    chances: Mapping[str, Sequence[float]]
    lifts: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> Self | None:
        """Fit on the cleaned rows that have a known state. Return None if there are none."""
        train = df.where(has_known_state())
        state_counts = Counter()
        prefix_counts = defaultdict(Counter)
        # Safe to collect: about a hundred prefixes and at most 27 states.
        for prefix, state, count in (
            train.groupBy(_id_prefix(), "state").count().collect()
        ):
            state_counts[state] += count
            prefix_counts[prefix][state] = count
        if not state_counts:
            return None
        priors = {
            state: state_counts[state] / state_counts.total()
            for state in sorted(state_counts)
        }
        # Smooth each prefix's counts with one pseudocount, distributed according to the priors.
        prefix_probs = {
            prefix: [
                (counts[state] + prior) / (counts.total() + 1)
                for state, prior in priors.items()
            ]
            for prefix, counts in prefix_counts.items()
        }
        index = (
            array_position(_nested_literal(list(priors), "array<string>"), col("state"))
            - 1
        )
        lift = (
            col("count") / _nested_literal(priors, "map<string, double>")[col("state")]
        )
        entries = collect_list(
            struct(index.cast("int").alias("place"), lift.alias("lift"))
        )
        by_name = (
            train.groupBy("municipio_name", "state").count().groupBy("municipio_name")
        )
        return cls(
            priors, prefix_probs, by_name.agg(sort_array(entries).alias("lifts"))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_state` and its probability, `confidence`, to cleaned rows."""
        prefix_probs = _nested_literal(self.chances, "map<string, array<double>>")
        priors = _nested_literal(list(self.shares.values()), "array<double>")
        state_probs = coalesce(try_element_at(prefix_probs, _id_prefix()), priors)
        total = aggregate(
            "lifts", lit(1.0), lambda acc, entry: acc + _name_weight(entry)
        )
        confidence = least(-col("best.shortfall") / coalesce(total, lit(1.0)), lit(1.0))
        state = _nested_literal(list(self.shares), "array<string>")[col("best.place")]
        return (
            lookup_join(df, self.lifts, ["municipio_name"])
            .withColumn("chances", state_probs)
            .withColumn("best", _most_likely_state())
            .select(
                *df.columns,
                state.alias("predicted_state"),
                confidence.alias("confidence"),
            )
        )


def predict_states(train: DataFrame, df: DataFrame) -> DataFrame:
    """Fit and apply a `StateModel`. Both prediction columns are null without training data."""
    if model := StateModel.fit(train):
        return model.predict(df)
    null = lit(None)
    return df.withColumns(
        {"predicted_state": null.cast("string"), "confidence": null.cast("double")}
    )


def _id_prefix() -> Column:
    return coalesce(col("municipio_id").cast("string").substr(1, 2), lit(""))


def _name_weight(entry: Column) -> Column:
    """Return the weight that a row's name adds to the state in the given `lifts` entry."""
    return col("chances")[entry["place"]] * entry["lift"]


def _most_likely_state() -> Column:
    """Return the most likely state's index as `place` and its negated weight as `shortfall`.

    The only candidates are the top state for the id prefix and the states in the name's `lifts`.
    """

    def build_candidate(weight: Column, index: Column) -> Column:
        return struct((-weight).alias("shortfall"), index.cast("int").alias("place"))

    def apply_lift(entry: Column) -> Column:
        return build_candidate(
            col("chances")[entry["place"]] + _name_weight(entry), entry["place"]
        )

    max_prob = array_max("chances")
    prefix_candidate = build_candidate(
        max_prob, array_position("chances", max_prob) - 1
    )
    return least(prefix_candidate, array_min(transform("lifts", apply_lift)))


def _nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a nested literal from a single JSON string rather than one literal per element."""
    return from_json(lit(json.dumps(value)), data_type)


def propose_states(raw: DataFrame) -> tuple[DataFrame, float | None]:
    """Predict the state of every distinct record, training on most of the labelled records.

    The train/test split is based on name length, so test names never leak into training.
    Returns the predictions and the test accuracy, which is None if the test set is empty.
    """
    is_held_out = length("municipio_name") % 5 == 0
    split = first_matching_label(
        {"unlabelled": ~has_known_state(), "test": is_held_out}, "train"
    )
    deduplicated = clean_rows(raw).select(*MUNICIPIOS.columns).distinct()
    df = materialize(deduplicated.withColumn("split", split)).rows
    is_correct = (col("predicted_state") == col("state")).cast("double")
    predictions = materialize(
        predict_states(df.where(col("split") == "train"), df),
        accuracy=avg(when(col("split") == "test", is_correct)),
    )
    return predictions.rows, predictions.figures["accuracy"]


def rank_suspect_names(raw: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Rank distinct cleaned names by how anomalous their spelling, length or words are.

    `surprise` is the spelling's surprisal in bits per character, and `word_support` measures how
    common the words are. `suspicion` is the highest z-score among surprisal, length and word
    rarity; `is_suspect` is true at or above `threshold`. A rare word under one id is probably a
    typo, but under several ids it suggests a placeholder and is weighted up to 2x. Names with a
    known placeholder word are always flagged. Encoding errors are common enough to be learned as
    normal spelling, so `is_garbled` names are scored but excluded from training.
    """
    named = raw.where(has_name()).withColumn(
        "is_garbled", is_garbled(col("municipio_name"))
    )
    names = (
        clean_rows(named)
        .groupBy("municipio_name")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("municipio_id").alias("id_count"),
            F.max("is_garbled").alias("is_garbled"),
        )
    )
    has_valid_encoding = ~col("is_garbled")
    features = {
        "spelling": col("surprise"),
        "length": F.log(length("municipio_name")),
        "wording": -log1p("word_support"),
    }
    metrics = {}
    for name, feature in features.items():
        metrics[f"{name}_mean"] = avg(when(has_valid_encoding, feature))
        metrics[f"{name}_spread"] = stddev_pop(when(has_valid_encoding, feature))
    word_scores = with_word_support(materialize(names).rows, "municipio_name")
    scored = materialize(
        with_surprisal(word_scores, "municipio_name", learn_from=has_valid_encoding),
        **metrics,
    )

    z_scores = {
        name: (feature - (scored.figures[f"{name}_mean"] or 0))
        / (scored.figures[f"{name}_spread"] or 1)
        for name, feature in features.items()
    }
    z_scores["wording"] *= least(sqrt(greatest("id_count", lit(1))), lit(2))
    has_placeholder = strip_accents(col("municipio_name")).rlike(
        rf"\b(?:{'|'.join(PLACEHOLDER_WORDS)})\b"
    )
    anomaly_score = greatest(*z_scores.values(), when(has_placeholder, 2 * threshold))
    name_scores = scored.rows.withColumn("suspicion", F.round(anomaly_score, 4))
    ranked = add_row_numbers(
        name_scores, [desc("suspicion"), asc("municipio_name")], "suspect_rank"
    )
    return ranked.withColumn("is_suspect", col("suspicion") >= threshold)


def forecast_volumes(
    bronze: DataFrame, bounds: tuple[float, float] = (0.8, 1.25)
) -> DataFrame:
    """Compare each known state's row count in the latest load with its linear trend forecast.

    A state missing from a load counts as 0 rows. The volume is unusual if the actual-to-expected
    ratio is outside `bounds`. The trend needs two earlier loads; with fewer the result is empty.
    """
    dates = LoadCalendar.of(bronze).dates
    silver = silver_rows(bronze).where(has_known_state() & lit(len(dates) >= 3))
    row_count = col("rows")
    age = datediff(lit(max(dates, default=None)), "ingestion_date")
    expected = greatest(
        _linear_trend_forecast(dates, age, when(age > 0, row_count)), lit(1.0)
    )
    ratio = col("actual_rows") / col("expected_rows")
    return (
        summarize(silver, ["state", "ingestion_date"], "rows")
        .groupBy("state")
        .agg(
            F.sum(when(age == 0, row_count).otherwise(0)).alias("actual_rows"),
            expected.alias("expected_rows"),
        )
        .withColumns(
            {"volume_ratio": ratio, "is_unusual": ~F.round(ratio, 6).between(*bounds)}
        )
    )


def _linear_trend_forecast(
    dates: Sequence[date], age: Column, row_count: Column
) -> Column:
    """Build an aggregate for the least-squares intercept of earlier loads' `row_count` on `age`.

    The intercept is a weighted sum of the counts, with weights that depend only on the dates, so
    empty loads count as 0 without needing zero-filled rows.
    """
    ages = [(dates[-1] - load_date).days for load_date in dates[:-1]]
    age_sum = sum(ages)
    age_sq_sum = sum(days * days for days in ages)
    weight = float(age_sq_sum) - float(age_sum) * age
    return try_divide(
        F.sum(row_count * weight),
        lit(float(len(ages) * age_sq_sum - age_sum * age_sum)),
    )


def predict_missing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's state from its id and name, to suggest values for unknown states."""
    predictions, accuracy = propose_states(
        read_input(spark, data_dir, "municipios_raw")
    )
    log.info("model=missing_state test_accuracy=%s", accuracy)
    return predictions


def score_suspect_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank names by anomaly score so that junk, test entries and garbled text come first."""
    return rank_suspect_names(read_input(spark, data_dir, "municipios_raw"))


def forecast_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag states whose row count in the latest load deviates from their trend."""
    return forecast_volumes(read_input(spark, data_dir, "municipios_loads"))
