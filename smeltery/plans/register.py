"""Shared helpers for the register's jobs: validation, deduplication, load dates and change logs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    trim,
    try_element_at,
    when,
)

from smeltery.datasets import MUNICIPIOS, REGIONS
from smeltery.functions.casts import lenient_integer
from smeltery.operators.cleaning import classify
from smeltery.operators.grouping import max_row_per_key, min_per_key
from smeltery.plans.layers import clean_values, to_silver

# Run dates of the latest and previous deliveries in the input tables.
DELIVERY_DATE = date(2024, 1, 15)
EARLIER_DELIVERY_DATE = date(2024, 1, 1)

# Sentinel that senders use for municipalities with no id assigned yet.
PLACEHOLDER_ID = 9999999

KNOWN_STATES = tuple(sorted(state for states in REGIONS.values() for state in states))

# Deduplication keeps the first row per id, sorted by these columns ascending with nulls last.
RECORD_ORDER = ("municipio_name", "state")

# Changes to an id are applied in this order, regardless of arrival order.
CHANGE_ORDER = ("changed_at", "change_id")


def silver_rows(df: DataFrame) -> DataFrame:
    """Convert raw or bronze municipality rows to silver: drop null ids and clean the rest."""
    return to_silver(df, MUNICIPIOS)


def clean_rows(df: DataFrame) -> DataFrame:
    """Apply the silver cleaning rules to municipality rows without dropping null ids."""
    return clean_values(df, MUNICIPIOS)


def rows_with_integer_id(df: DataFrame) -> DataFrame:
    """Convert rows to silver and keep those whose id parses as an integer."""
    return silver_rows(df).where(col("municipio_id").isNotNull())


def with_region(df: DataFrame) -> DataFrame:
    """Add or recompute `region` from the already cleaned `state` column."""
    return classify(df, "state", "region", REGIONS)


def has_usable_id() -> Column:
    """Check whether a cleaned row's id is an integer other than the placeholder. Never null."""
    return coalesce(col("municipio_id") != PLACEHOLDER_ID, lit(False))


def has_name(column: str = "municipio_name") -> Column:
    """Check whether a row's name is non-empty after trimming spaces. Never null.

    Also works on raw rows. Filter before cleaning, or Spark upper-cases each name a second time
    to evaluate the predicate.
    """
    return coalesce(trim(column) != "", lit(False))


def has_known_state() -> Column:
    """Check whether a cleaned row's state is one of the 27 state codes. Never null."""
    return coalesce(col("state").isin(*KNOWN_STATES), lit(False))


def records(df: DataFrame) -> DataFrame:
    """Clean and deduplicate a delivery to one record per integer id."""
    return min_per_key(rows_with_integer_id(df), ["municipio_id"], RECORD_ORDER)


def records_by_load(bronze_df: DataFrame) -> DataFrame:
    """Clean and deduplicate bronze rows to one record per integer id and ingestion date."""
    valid_df = rows_with_integer_id(bronze_df)
    return min_per_key(valid_df, ["municipio_id", "ingestion_date"], RECORD_ORDER)


def unambiguous_states_by_id(silver_df: DataFrame) -> DataFrame:
    """Map each usable id to its known state (`state_of_id`), or null if it has several."""
    return (
        silver_df.where(has_known_state() & has_usable_id())
        .groupBy("municipio_id")
        .agg(
            when(F.min("state") == F.max("state"), F.min("state")).alias("state_of_id")
        )
    )


def is_valid_change() -> Column:
    """Check whether a raw change is an insert, update or delete of an integer id. Never null."""
    has_id = lenient_integer(col("municipio_id")).isNotNull()
    return col("op").isNotNull() & col("op").isin("I", "U", "D") & has_id


def is_delete() -> Column:
    """Check whether a change is a delete. Never null."""
    return col("op").eqNullSafe("D")


def get_valid_changes(changes_df: DataFrame) -> DataFrame:
    """Filter a raw change log or stream to valid changes, cleaned like silver. Keeps duplicates."""
    valid_df = clean_rows(changes_df.where(is_valid_change()))
    return valid_df.withColumn("successor_id", lenient_integer(col("successor_id")))


def get_latest_changes(
    df: DataFrame, *columns: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change per id and any extra keys in `within`, given valid changes.

    The result contains the keys, the ordering columns, `op` and `columns`.
    """
    keys = ["municipio_id", *within]
    return max_row_per_key(
        df.select(*keys, *CHANGE_ORDER, "op", *columns), keys, CHANGE_ORDER
    )


@dataclass(frozen=True)
class LoadCalendar:
    """The sorted load dates of an archive. Holds at most one per day, regardless of data volume."""

    dates: tuple[date, ...]

    @classmethod
    def of(cls, bronze_df: DataFrame) -> "LoadCalendar":
        """Build the calendar from bronze, including loads whose rows are all dropped in silver."""
        date_rows = bronze_df.select("ingestion_date").distinct().collect()
        return cls(tuple(sorted(row.ingestion_date for row in date_rows)))

    def after(self, load_date: Column) -> Column:
        """Return the next load date, or null for the last load."""
        return _map_date(load_date, self.dates[:-1], self.dates[1:])

    def before(self, load_date: Column) -> Column:
        """Return the previous load date, or null for the first load."""
        return _map_date(load_date, self.dates[1:], self.dates[:-1])

    def beside_load_before(
        self, counts_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Given a `count` per load and key, add the previous load's count as `count_before`.

        `count_before` is null for the first load. A key present in only one of the two loads
        counts as 0 in the other, so a key that disappears gets an extra row.
        """
        load_date = col("ingestion_date")
        count = col("count")
        zero = lit(0).cast("bigint")
        current_load = struct(load_date, count.alias("now"), zero.alias("before"))
        next_load_date = self.after(load_date).alias("ingestion_date")
        next_load = struct(next_load_date, zero.alias("now"), count.alias("before"))
        return (
            counts_df.select(*keys, inline(array(current_load, next_load)))
            .where(load_date.isNotNull())
            .groupBy(load_date, *keys)
            .agg(
                F.sum("now").alias("count"),
                when(self.before(load_date).isNotNull(), F.sum("before")).alias(
                    "count_before"
                ),
            )
        )


def _map_date(
    date_col: Column, sources: Sequence[date], targets: Sequence[date]
) -> Column:
    pairs = ", ".join(
        f"DATE'{source}', DATE'{target}'" for source, target in zip(sources, targets)
    )
    return try_element_at(expr(f"CAST(map({pairs}) AS map<date, date>)"), date_col)
