"""Five-stage `smeltery.llm` pipeline that converts raw documents to token files for training.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
scratch directory, so losing an executor does not recompute earlier stages. All stages operate on
full texts and accept an empty DataFrame, and all but the last preserve extra columns.

    spark-submit --conf spark.smeltery.tokenFolder=OUTPUT corpus_pipeline.py DATA_DIR
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from smeltery.llm.corpus import read_corpus, read_documents
from smeltery.llm.decontamination import decontaminate
from smeltery.llm.language_id import fit_language_tagger, filter_by_language_share
from smeltery.llm.mixing import mix_sources
from smeltery.llm.near_dedup import drop_near_duplicates
from smeltery.llm.queries import pack_and_verify
from smeltery.sources.scratch import materialize

TOKEN_FOLDER = "spark.smeltery.tokenFolder"


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have no letters, or where no language accounts for 60% of the words.

    The model is trained on documents with a ``lang`` label. If none is labeled, every document
    that contains letters is kept.
    """
    return filter_by_language_share(docs, fit_language_tagger(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by 80% five-word shingle overlap.

    Duplicate rows are reduced to one. Documents with no words or a null id are not clustered.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the same total word count, downsampling large sources and upsampling small ones.

    A document appears once per draw, up to four times. A null source counts as its own source, and
    sources with no words are not sampled.
    """
    return mix_sources(docs).draws.select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write every row to token files and return each row's location, size and checksum.

    Files are written to the empty directory configured by `TOKEN_FOLDER`, or to scratch space if
    unset. Null text is encoded as just the end-of-text token. Rows are not deduplicated.
    """
    return pack_and_verify(docs, spark.conf.get(TOKEN_FOLDER, None))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir` and return the final stage's output."""
    docs = read_documents(spark, data_dir)
    previous = None
    for _, stage in STAGES:
        materialized = materialize(stage(spark, docs, data_dir))
        if previous:
            previous.folder.remove()
        docs, previous = materialized.rows, materialized
    return docs


if __name__ == "__main__":
    with SparkSession.builder.appName("corpus pipeline").getOrCreate() as session:
        run(session, sys.argv[1]).selectExpr(
            "count(*) AS rows", "sum(n_tokens) AS tokens"
        ).show()
