"""Entity resolution: learn from labelled pairs whether two similar records are the same place."""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    exp,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    nullif,
    regexp_replace,
    struct,
    substr,
    upper,
    when,
)

from smeltery.functions.labels import first_matching_label
from smeltery.functions.text import standardize, strip_accents, fix_double_encoding
from smeltery.operators.skew import ensure_parallelism
from smeltery.plans.register import KNOWN_STATES
from smeltery.sources.inputs import read_input
from smeltery.sources.scratch import materialize

log = logging.getLogger(__name__)

# Features compare the edit distance with these fixed thresholds, and one relative to name length.
_EDIT_DISTANCE_THRESHOLDS = (0, 1, 2, 3, 5)
_LETTERS_PER_EDIT = 6

_REGULARIZATION = 0.002

# Round the weights so that scores don't depend on the order in which Spark adds partial sums.
_WEIGHT_DECIMALS = 3


@dataclass(frozen=True)
class MatchModel:
    """A logistic regression model over the features from `extract_pair_features`."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return a pair's match probability, computed from its `evidence` column."""
        features = col("evidence")
        terms = (
            features[name].cast("int") * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def extract_pair_features(pairs: DataFrame) -> DataFrame:
    """Add `evidence`, a struct of non-null boolean features comparing each pair's names and states.

    Names are compared after repairing their encoding and removing accents, punctuation and
    Portuguese prepositions. The comparison allows for a first word abbreviated to its initial.
    """
    normalized_df = pairs.withColumns(
        {side: _normalize_pair_side(side) for side in ("left", "right")}
    )
    left, right = col("left"), col("right")
    min_length = least(length(left["letters"]), length(right["letters"]))
    max_distance = greatest(
        lit(max(_EDIT_DISTANCE_THRESHOLDS)), floor(min_length / _LETTERS_PER_EDIT)
    ).cast("int")
    distances_df = normalized_df.withColumns(
        {
            "written_edits": _edits(left["written"], right["written"], max_distance),
            "edits": least(
                _edits(left["letters"], right["letters"], max_distance),
                _abbreviation_edit_distance(left, right, max_distance),
                _abbreviation_edit_distance(right, left, max_distance),
            ),
        }
    )
    edit_distance = col("edits")
    same_state = left["state"] == right["state"]
    both_states_known = left["state"].isin(*KNOWN_STATES) & right["state"].isin(
        *KNOWN_STATES
    )
    features = {
        "same_state": same_state,
        "other_state": both_states_known & ~same_state,
        "same_state_and_alike_as_written": same_state & (col("written_edits") <= 3),
        **{
            f"within_{threshold}_edits": edit_distance <= threshold
            for threshold in _EDIT_DISTANCE_THRESHOLDS
        },
        "few_edits_for_length": edit_distance * _LETTERS_PER_EDIT <= min_length,
        "lengths_differ": F.abs(length(left["letters"]) - length(right["letters"])) > 2,
        "abbreviated": left["has_initial"] | right["has_initial"],
        "name_missing": left["written"].isNull()
        | right["written"].isNull()
        | (min_length == 0),
    }
    feature_struct = struct(
        *[feature.eqNullSafe(True).alias(name) for name, feature in features.items()]
    )
    return distances_df.select(*pairs.columns, feature_struct.alias("evidence"))


def _normalize_pair_side(side: str) -> Column:
    name = col(f"{side}_name")
    normalized_name = strip_accents(upper(fix_double_encoding(name)))
    return struct(
        standardize(col(f"{side}_state")).alias("state"),
        standardize(name).alias("written"),
        regexp_replace(normalized_name, r"\hD(?:E|[AO]S?)\h|[^A-Z0-9]", "").alias(
            "letters"
        ),
        name.rlike(r"\A\h*+\p{L}\p{M}?\.").alias("has_initial"),
    )


def _edits(left: Column, right: Column, max_distance: Column) -> Column:
    """Return the Levenshtein distance, or null above `max_distance`, the largest feature threshold."""
    return nullif(call_function("levenshtein", left, right, max_distance), lit(-1))


def _abbreviation_edit_distance(
    abbreviated: Column, full: Column, max_distance: Column
) -> Column:
    """Return the suffix edit distance ('S. Paulo' vs 'Sao Paulo'), or null with no matching initial."""
    suffix = substr(abbreviated["letters"], lit(2))
    initial_matches = abbreviated["has_initial"] & (
        abbreviated["letters"].substr(1, 1) == full["letters"].substr(1, 1)
    )
    return when(
        initial_matches,
        _edits(suffix, F.right(full["letters"], length(suffix)), max_distance),
    )


def fit_match_model(labelled_df: DataFrame) -> MatchModel:
    """Fit the model on pairs with extracted features and a known `same_place` label.

    Pairs with identical features and label are first aggregated into weighted rows. The number of
    groups is bounded by the feature count, so fitting time doesn't grow with the number of pairs.
    """
    feature_names = labelled_df.schema["evidence"].dataType.names
    label = col("same_place").cast("double").alias("label")
    groups = materialize(
        labelled_df.select("evidence.*", label)
        .groupBy(*feature_names, "label")
        .count(),
        pairs=F.sum("count"),
        matches=F.sum(col("count") * col("label")),
    )
    pair_count = groups.figures["pairs"] or 0
    match_count = groups.figures["matches"] or 0
    if match_count in (0, pair_count):
        return MatchModel(
            math.log((match_count + 1) / (pair_count - match_count + 1)), {}
        )
    training_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(groups.rows)
    model = LogisticRegression(weightCol="count", regParam=_REGULARIZATION).fit(
        training_df
    )
    weights = [round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients]
    return MatchModel(
        round(model.intercept, _WEIGHT_DECIMALS), dict(zip(feature_names, weights))
    )


def score_pairs(pairs: DataFrame) -> tuple[DataFrame, float | None]:
    """Train on an 80/20 split of the labelled pairs, then score all pairs, labelled or not.

    Returns the scores and the accuracy on the held-out test set (None if that set is empty).
    """
    split = first_matching_label(
        {"unlabelled": isnull("same_place"), "test": col("pair_id") % 5 == 0}, "train"
    )
    features_df = extract_pair_features(ensure_parallelism(pairs)).withColumn(
        "split", split
    )
    features_df = materialize(
        features_df.select("pair_id", "split", "same_place", "evidence")
    ).rows
    model = fit_match_model(features_df.where(col("split") == "train"))
    scored_df = features_df.withColumn(
        "match_probability", model.probability()
    ).withColumn("predicted_same", col("match_probability") >= 0.5)
    is_correct = (col("predicted_same") == col("same_place")).cast("double")
    accuracy = scored_df.where(col("split") == "test").agg(avg(is_correct)).first()[0]
    return scored_df.drop("same_place", "evidence"), accuracy


def learn_duplicate_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duplicate-matching model on manually labelled pairs, and score all pairs."""
    scored_df, accuracy = score_pairs(read_input(spark, data_dir, "reviewed_pairs"))
    log.info("model=duplicate_match test_accuracy=%s", accuracy)
    return scored_df
