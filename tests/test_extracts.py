"""Tests for sorted extracts: recomputation, caching and row numbering."""

from datetime import date

import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import asc, desc, raise_error

from smeltery.operators import ordering
from smeltery.plans.serving import export_sorted_silver
from smeltery.settings import configured
from smeltery.sources.extracts import write_extract
from smeltery.sources.scratch import checkpoint
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    to_multiset,
    append_failing_row,
    write_tables,
)


def test_extract_rows_are_computed_once(spark, tmp_path):
    evaluation_count = spark.sparkContext.accumulator(0)

    def count_evaluation(value):
        evaluation_count.add(1)
        return (value,)

    df = spark.createDataFrame(
        spark.sparkContext.range(100).map(count_evaluation), "id bigint"
    )
    assert write_extract(df, [desc("id")], str(tmp_path / "out")) == 100
    assert evaluation_count.value == 100


def test_sorted_rows_are_not_rescanned_for_counting(spark, monkeypatch):
    def checkpoint_with_read_failure(df):
        return checkpoint(df).where(raise_error(INJECTED_FAILURE_MESSAGE).isNull())

    monkeypatch.setattr(ordering, "checkpoint", checkpoint_with_read_failure)
    numbered = ordering.add_row_numbers(spark.range(9), [asc("id")], "number")
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        numbered.collect()


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_row_numbers_are_contiguous_with_more_ranges_than_shuffle_partitions(
    spark, count
):
    many_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 100,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    }
    with configured(spark, many_partitions_conf):
        numbered = ordering.add_row_numbers(spark.range(count), [desc("id")], "number")
    assert to_multiset(numbered) == to_multiset(
        (count - value, value) for value in range(count)
    )


def test_write_extract_unpersists_on_success_and_failure(spark, tmp_path):
    valid_df = spark.range(7)
    failing_df = append_failing_row(spark.range(7))
    write_extract(valid_df, [asc("id")], str(tmp_path / "out"))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        write_extract(failing_df, [asc("id")], str(tmp_path / "out"))
    assert valid_df.storageLevel == failing_df.storageLevel == StorageLevel.NONE


def test_dataframe_cached_by_caller_stays_cached(spark, tmp_path):
    df = spark.range(11).persist(StorageLevel.MEMORY_ONLY)
    try:
        write_extract(df, [asc("id")], str(tmp_path / "out"))
        assert df.storageLevel == StorageLevel.MEMORY_ONLY
    finally:
        df.unpersist()


def test_silver_export_sorts_nulls_first_and_numbers_each_duplicate(spark, tmp_path):
    may, june = date(2023, 5, 15), date(2023, 6, 15)
    loads = [("1", "Itu", "SP", may), ("1", "Itu", "SP", may), ("x", " itu", "sp", may)]
    loads += [
        ("2", None, None, june),
        ("2", " ", None, june),
        (None, "Itu", "SP", june),
    ]
    assert to_multiset(
        export_sorted_silver(spark, write_tables(tmp_path, municipios_loads=loads))
    ) == to_multiset(
        [
            (1, 2, None, None, june, "UNKNOWN"),
            (2, 2, "", None, june, "UNKNOWN"),
            (3, None, "ITU", "SP", may, "SUDESTE"),
            (4, 1, "ITU", "SP", may, "SUDESTE"),
            (5, 1, "ITU", "SP", may, "SUDESTE"),
        ]
    )
