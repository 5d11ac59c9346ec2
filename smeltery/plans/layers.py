"""DataFrame transformations for the bronze, silver and gold layers.

Bronze and silver are narrow transformations with no shuffle. All three also support streaming.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, desc

from smeltery.datasets import Dataset
from smeltery.operators import cleaning
from smeltery.operators.grouping import summarize


def to_bronze(
    raw: DataFrame, dataset: Dataset, run_date: date | None = None
) -> DataFrame:
    """Trim the raw string columns and add `run_date` (default: today) as the ingestion date."""
    trimmed_df = cleaning.trim_columns(raw.select(*dataset.columns), dataset.columns)
    return cleaning.add_ingestion_date(trimmed_df, run_date)


def clean_values(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast, standardise and classify the dataset's columns without dropping any rows."""
    df = cleaning.cast_columns(df, dataset.types, dataset.strict)
    df = cleaning.standardize_text(df, dataset.text_columns)
    for rule in dataset.classifications:
        df = cleaning.classify(df, rule.source, rule.target, rule.groups, rule.default)
    return df


def to_silver(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Drop bronze rows with nulls in required columns, and clean the remaining rows.

    The null check runs on the raw strings, before casting. A row with a non-numeric id is kept
    with a null id, so that a typo doesn't exclude a place from the counts.
    """
    return clean_values(cleaning.drop_null_rows(bronze, dataset.required), dataset)


def to_gold(silver: DataFrame, dataset: Dataset) -> DataFrame:
    """Aggregate silver to a row count and latest ingestion date per key."""
    latest_columns = {"reference_ingestion_date": "ingestion_date"}
    return summarize(silver, dataset.summary_keys, dataset.count_column, latest_columns)


def gold_order(dataset: Dataset) -> list[Column]:
    """Return the gold sort order: count descending, then keys ascending with nulls first."""
    return [desc(dataset.count_column), *map(asc_nulls_first, dataset.summary_keys)]
