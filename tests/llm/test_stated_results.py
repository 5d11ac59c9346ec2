"""Tests that compare SQL-expressible jobs with their reference queries in DuckDB."""

from pyspark.sql.functions import col, transform

from smeltery.llm import queries, queries_sql
from smeltery.llm.corpus import read_corpus
from smeltery.sources.inputs import input_path
from tests.support import assert_matches_sql


def test_near_duplicate_documents_match_reference_sql(spark, sample_dir):
    result_df = queries.group_near_duplicates(spark, sample_dir)
    assert result_df.where("NOT kept").count() > 80
    assert_matches_sql(result_df, queries_sql.GROUP_NEAR_DUPLICATES_SQL, sample_dir)


def test_embeddings_with_injected_duplicates_match_reference_sql(
    spark, sample_dir, tmp_path
):
    vectors_df = read_corpus(spark, sample_dir, "embeddings")
    for copy_index, shift in enumerate((0.0, 0.02, 0.04, None, float("nan")), start=1):
        shifted = transform("embedding", lambda value: value + shift)
        originals_df = vectors_df.where(col("vec_id") < 20 * copy_index)
        vectors_df = vectors_df.union(
            originals_df.select(col("vec_id") + 10**6 * copy_index, shifted, "label")
        )
    vectors_df.write.parquet(input_path(tmp_path, "embeddings"))
    result_df = queries.group_similar_embeddings(spark, str(tmp_path))
    assert result_df.where("NOT kept").count() >= 100
    assert_matches_sql(
        result_df, queries_sql.GROUP_SIMILAR_EMBEDDINGS_SQL, str(tmp_path)
    )
