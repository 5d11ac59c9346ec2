"""Jobs that run each operator on a directory of corpus tables with production parameters."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    nvl,
    sha2,
    size,
    transform,
)

from smeltery.llm.corpus import read_corpus, read_documents, materialize_step
from smeltery.llm.decontamination import mark_contamination
from smeltery.llm.embedding_dedup import find_similar_vectors
from smeltery.llm.language_id import fit_language_tagger, identify_languages
from smeltery.llm.language_model import train_and_score
from smeltery.llm.minhash import SimilarityConfig
from smeltery.llm.mixing import count_words, mix_sources
from smeltery.llm.near_dedup import find_near_duplicates
from smeltery.llm.secrets import KNOWN_PATTERNS, scan_secrets
from smeltery.llm.token_files import read_token_files, write_token_files
from smeltery.llm.toxicity import fit_toxicity_model, score_toxicity
from smeltery.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.7


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity >= 0.93 and mark one per group as kept."""
    return find_similar_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.93
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different values."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return mark_contamination(read_documents(spark, data_dir), benchmark)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 0.8 and mark one per group as kept."""
    config = SimilarityConfig(shingle_words=2, threshold=0.8)
    return find_near_duplicates(read_documents(spark, data_dir), config)


def pack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's location, size and checksum."""
    return pack_and_verify(read_corpus(spark, data_dir, "documents"))


def pack_and_verify(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files to `path` or scratch space, then read back each document's metadata."""
    path = path or scratch_folder(docs.sparkSession, "tokens").path
    ids_written = write_token_files(docs, path, END_OF_DOCUMENT_ID)
    log.info("path=%s ids_written=%d", path, ids_written)
    return read_token_files(docs.sparkSession, path, with_ids=False)


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, holding out one seventh from training."""
    is_held_out = _in_fold(2, folds=7)
    path = scratch_folder(spark, "trigrams").path
    model, scores = train_and_score(read_documents(spark, data_dir), ~is_held_out, path)
    train_tokens = lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one fifth of the documents from training."""
    is_held_out = _in_fold(0, folds=5)
    tagger = fit_language_tagger(
        read_corpus(spark, data_dir, "documents").where(~is_held_out)
    )
    return identify_languages(read_documents(spark, data_dir), tagger).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "n_words"
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind, and list their spans as ``kind:start:end``.

    ``base_sha256`` hashes the list of known-pattern spans, while ``spans`` lists every span.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    known_kinds = [rule.kind for rule in KNOWN_PATTERNS]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, known_kinds),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("random"),
    )


def draw_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture the same size as the corpus, with more uniform source weights."""
    doc_sizes = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        nvl(count_words("text"), lit(0)).cast("bigint").alias("n_tokens"),
    )
    mixture = mix_sources(materialize_step(doc_sizes).rows, tokens=col("n_tokens"))
    return mixture.draws.select(
        "row.*", "epoch", "position", "weight", lit(mixture.exponent).alias("exponent")
    )


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out one third of the labels from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(1, folds=3)
    model = fit_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def _in_fold(fold: int, folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold
