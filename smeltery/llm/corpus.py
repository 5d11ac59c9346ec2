"""Corpus table readers and shared helpers for selecting, materializing and joining rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from smeltery import settings
from smeltery.operators.skew import lookup_join, ensure_parallelism
from smeltery.sources.inputs import input_path
from smeltery.sources.scratch import MaterializedResult, materialize

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

_BROADCAST_FILE_BYTES = 16 << 20

# Keep Arrow batches small, since each is held twice off-heap and once in Python. A step's shuffle
# files are no longer needed once its result is materialized.
_STEP_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, partitioned across all cores even if the input is one small file."""
    return ensure_parallelism(read_corpus(spark, data_dir, "documents"))


def sanitize_text(column: str = "text") -> Column:
    """Coerce a column to the valid UTF-8 that tasks expect, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def select_ids_and_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and `extra_cols` to avoid name collisions downstream."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text(), *extra_cols
    )


def materialize_step(df: DataFrame, **metrics: Column) -> MaterializedResult:
    """Materialize `df` to shared scratch space, using small Arrow batches and shuffle cleanup."""
    with settings.configured(df.sparkSession, _STEP_SPARK_CONF):
        return materialize(df, **metrics)


def join_doc_results(docs: DataFrame, results: MaterializedResult) -> DataFrame:
    """Pack each document into a ``row`` struct and left-join `results` on ``doc_id``."""
    packed = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), struct("*").alias("row")
    )
    return lookup_stored(packed, results, "doc_id")


def lookup_stored(
    df: DataFrame, table: MaterializedResult, *join_keys: str
) -> DataFrame:
    """Left-join a table, broadcasting it if small in rows and bytes, otherwise salting hot keys."""
    is_small = table.folder.count_bytes() <= _BROADCAST_FILE_BYTES
    return lookup_join(
        df, table.rows, join_keys, table_rows=table.count if is_small else None
    )


def lot(*cols: Column | str) -> Column:
    """Hash columns to a pseudo-random number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)
