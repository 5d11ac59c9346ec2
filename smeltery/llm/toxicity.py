"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The features use lexicons learned from the labels, so they work for any language. To avoid target
leakage through rare words, each fold's features are extracted with a lexicon fitted on the other
folds. One fold is also held out of tree training for calibration.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, pmod

from smeltery.llm.arrays import (
    matrix_to_column,
    offsets_to_row_indices,
    slice_text_batches,
)
from smeltery.llm.corpus import (
    select_ids_and_texts,
    lookup_stored,
    lot,
    materialize_step,
)
from smeltery.llm.groups import Batches
from smeltery.llm.minhash import compute_shingle_sets
from smeltery.llm.toxicity_features import (
    FEATURE_NAMES,
    LEXICON_TIERS,
    Lexicon,
    extract_features,
    tokenize_and_normalize,
    hash_terms,
)
from smeltery.reporting import create_report_df

_NUM_FOLDS = 5
_CALIBRATION_FOLD = 0
# Smoothing pseudocount: each term is weighted as if it occurred in this many extra non-toxic texts.
_NON_TOXIC_PRIOR = 2
_DEDUP_SHINGLE_WORDS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, the GBT classifier trained on its features, and a calibration model."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    lexicon_size: int = 50_000,
    trees: int = 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit on the texts of at most `sample_size` random `labels` (``doc_id``, ``toxic`` 0 or 1).

    The lexicon keeps the `lexicon_size` highest-weighted terms. Null labels and ids are ignored,
    and an id with conflicting labels counts as toxic. The empty text is always included as a
    non-toxic example, so without any labels all texts score about 0.
    """
    spark = docs.sparkSession
    examples = materialize_step(_sample_examples(docs, labels, sample_size, seed))
    *out_of_fold_lexicons, lexicon = _fit_lexicons(examples.rows, lexicon_size)

    def featurize(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            for fold in np.unique(batch["fold"]):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                features = matrix_to_column(
                    extract_features(fold_batch["text"], out_of_fold_lexicons[fold])
                )
                yield fold_batch.select(["fold", "label"]).append_column(
                    "features", features
                )

    schema = "fold int, label int, features array<double>"
    empty_text_df = create_report_df(
        spark, [(_NUM_FOLDS, 0, [0.0] * len(FEATURE_NAMES))], schema
    )
    # The feature table is small and boosting makes many passes, so fewer partitions are faster.
    features_df = (
        examples.rows.mapInArrow(featurize, schema).union(empty_text_df).repartition(2)
    )
    vectors_df = materialize_step(features_df).rows.withColumn(
        "features", array_to_vector("features")
    )
    examples.folder.remove()

    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=3,
        stepSize=0.3,
        maxBins=128,
        minInstancesPerNode=3,
        seed=seed,
    )
    gbt_model = gbt.fit(vectors_df.where(col("fold") != _CALIBRATION_FOLD))
    holdout_df = _add_boosted_score(
        gbt_model, vectors_df.where(col("fold") == _CALIBRATION_FOLD)
    )
    # Anchor the calibration curve at 0 and 1, even if the holdout fold is missing a class.
    anchors_df = create_report_df(
        spark, [(0.0, 0), (1.0, 1)], "boosted double, label int"
    )
    isotonic = IsotonicRegression(featuresCol="boosted", predictionCol="score")
    return ToxicityModel(
        lexicon,
        gbt_model,
        isotonic.fit(holdout_df.select(*anchors_df.columns).union(anchors_df)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and document-level toxicity probability as ``score``.

    Null texts are scored as empty. Rows are scored independently, regardless of id, and the score
    depends only on the text, so identical texts get identical scores.
    """
    lexicon = model.lexicon

    def featurize(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            features = matrix_to_column(extract_features(batch["text"], lexicon))
            yield batch.select(["doc_id"]).append_column("features", features)

    features_df = select_ids_and_texts(docs).mapInArrow(
        featurize, "doc_id bigint, features array<double>"
    )
    scored_df = _add_boosted_score(
        model.trees, features_df.withColumn("features", array_to_vector("features"))
    )
    return model.calibration.transform(scored_df).select("doc_id", "score")


def _add_boosted_score(
    trees: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "boosted", vector_to_array("probability")[1]
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample ``text``, ``label`` and ``fold`` rows, one per near-duplicate cluster and label.

    Duplicates would otherwise leak their label through every rare word they share.
    """
    valid_labels = materialize_step(
        labels.select(col("doc_id").cast("bigint"), col("toxic").cast("int"))
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    sample_key = lot(lit(seed), "doc_id")
    sample = materialize_step(
        valid_labels.rows.where(sample_key * valid_labels.count < size)
        .orderBy(sample_key)
        .limit(size)
    )
    labelled_df = lookup_stored(select_ids_and_texts(docs), sample, "doc_id").where(
        isnotnull("label")
    )

    def add_minhash(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            shingles, offsets = compute_shingle_sets(
                batch["text"], _DEDUP_SHINGLE_WORDS
            )
            min_hashes = np.pad(shingles.view(np.int64), (0, 1))[offsets[:-1]]
            yield batch.append_column(
                "family", pa.array(min_hashes * (np.diff(offsets) > 0))
            )

    return (
        labelled_df.mapInArrow(
            add_minhash, "doc_id bigint, text string, label int, family bigint"
        )
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .select(
            pmod("family", lit(_NUM_FOLDS)).cast("int").alias("fold"), "label", "text"
        )
    )


def _fit_lexicons(examples: DataFrame, size: int) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one fitted on all folds.

    A term's weight is the smoothed fraction of its occurrences that are in toxic texts. Each
    distinct word counts once per text, so inflections add to a stem's count but repeats do not.
    """
    count_cols = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_NUM_FOLDS)
    ]

    def count_terms(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, 1 << 20):
            words, normalized = tokenize_and_normalize(batch["text"])
            terms, codes = np.unique(hash_terms(normalized), return_inverse=True)
            text_word_pairs = pa.array(
                offsets_to_row_indices(words.offsets) * len(normalized) + words.codes
            ).unique()
            text_idx, word_idx = np.divmod(
                text_word_pairs.to_numpy(), max(len(normalized), 1)
            )
            col_idx = (
                batch["label"].to_numpy() * _NUM_FOLDS + batch["fold"].to_numpy()
            )[text_idx]
            counts = np.zeros((len(count_cols), len(terms)), np.int32)
            for i, term_idx in enumerate(codes[word_idx].T):
                # Stems longer than the word repeat the whole-word hash, so count that only once.
                is_distinct = (term_idx != codes[word_idx, 0]) | (i == 0)
                np.add.at(
                    counts.ravel(),
                    (col_idx * len(terms) + term_idx)[is_distinct],
                    np.int32(1),
                )
            yield pa.record_batch([terms, *counts], ["term", *count_cols])

    def build_weight_expr(held_out: int) -> str:
        clean, toxic = (
            " + ".join(
                f"{label}_{fold}" for fold in range(_NUM_FOLDS) if fold != held_out
            )
            for label in ("clean", "toxic")
        )
        return f"({toxic}) / ({toxic} + {clean} + {_NON_TOXIC_PRIOR}) AS without_{held_out}"

    weights_df = (
        examples.mapInArrow(
            count_terms, "term bigint, " + ", ".join(f"{c} int" for c in count_cols)
        )
        .groupBy("term")
        .agg(*[F.sum(col_name).alias(col_name) for col_name in count_cols])
        .selectExpr("term", *map(build_weight_expr, range(_NUM_FOLDS + 1)))
    )
    max_weight = greatest(*weights_df.columns[1:])
    threshold = min(LEXICON_TIERS.values())
    top_terms_df = (
        weights_df.where(max_weight >= threshold)
        .orderBy(max_weight.desc(), "term")
        .limit(size)
    )
    terms, *weights = (column.to_numpy() for column in top_terms_df.toArrow().columns)
    return [Lexicon(terms[w >= threshold], w[w >= threshold]) for w in weights]
