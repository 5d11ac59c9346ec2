"""Skew-resistant window calculations over ordered rows.

A regular window sends all rows of a key to one task. Here, hot keys are range-partitioned into
consecutive slices instead. Each slice is its own window partition, and one aggregate row per slice
carries results across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    histogram_numeric,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from smeltery import settings
from smeltery.operators.skew import HotKeys, find_hot_keys, is_hot_key
from smeltery.sources.scratch import checkpoint, materialize, observe

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_PLACE_MASK = (1 << 33) - 1

# With one bin for every partition Spark allows, a histogram never merges bins, so counts are exact.
_MOST_PARTITIONS = (1 << 31) - 1


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over preceding or following rows.

    Attributes:
        value: the input expression; must be non-null, except for `latest_before`.
        within: builds the window expression from the value, partition columns and sort columns.
        total: builds the aggregate for a whole slice from the value and the sort key.
        combine: merges the result from the row's own slice with the result from other slices.
    """

    value: Column
    within: Callable[[Column, Sequence[str], Sequence[str]], Column]
    total: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_value(value: Column) -> WindowMeasure:
    """Build a measure for the previous row's value (lag); null for a key's first row."""

    def window_expr(
        value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return lag(value).over(Window.partitionBy(*keys).orderBy(*order_by))

    return WindowMeasure(value, window_expr, max_by, coalesce)


def next_value(value: Column) -> WindowMeasure:
    """Build a measure for the next row's value (lead); null for a key's last row."""

    def window_expr(
        value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return lead(value).over(Window.partitionBy(*keys).orderBy(*order_by))

    return WindowMeasure(value, window_expr, min_by, coalesce)


def latest_before(value: Column) -> WindowMeasure:
    """Build a measure for the last non-null value in preceding rows; null if there is none."""

    def window_expr(
        value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return last(value, ignorenulls=True).over(
            _preceding_rows_window(keys, order_by)
        )

    def aggregate_slice(value: Column, sort_key: Column) -> Column:
        return max_by(value, when(value.isNotNull(), sort_key))

    return WindowMeasure(value, window_expr, aggregate_slice, coalesce)


def sum_before(value: Column) -> WindowMeasure:
    """Build a measure for the sum over all preceding rows; 0 for a key's first row."""

    def window_expr(
        value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return coalesce(
            F.sum(value).over(_preceding_rows_window(keys, order_by)), lit(0)
        )

    return WindowMeasure(
        value, window_expr, lambda value, _: F.sum(value), lambda a, b: a + b
    )


def min_after(value: Column) -> WindowMeasure:
    """Build a measure for the minimum over all following rows; null for a key's last row."""

    def window_expr(
        value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        # Spark recomputes an unbounded-following frame for every row. Reversing the sort order
        # gives a growing frame, which is computed incrementally.
        return F.min(value).over(
            _preceding_rows_window(keys, [desc(name) for name in order_by])
        )

    return WindowMeasure(value, window_expr, lambda value, _: F.min(value), least)


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned once for repeated window calculations and filters.

    Attributes:
        keys: the window partition columns.
        order: the ascending sort columns within each key. Rows that tie must be exact duplicates.
        whole: the rows of non-hot keys.
        sliced: the rows of hot keys, tagged with `_slice`, or None if there are no hot keys.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: HotKeys | None = None,
    ) -> Self:
        """Split hot keys into slices. Unless `hot` is given, detecting them re-evaluates `rows`."""
        if hot is None:
            hot = find_hot_keys(rows, keys)
        if not hot:
            return cls(keys, order, rows)
        is_hot = is_hot_key(keys, hot)
        num_slices = 2 * settings.shuffle_partitions(rows.sparkSession)
        partitioned = rows.where(is_hot).repartitionByRange(num_slices, *keys, *order)
        slice_id = struct(
            struct(*keys).alias("key"), spark_partition_id().alias("number")
        )
        # Range boundaries vary between evaluations, so materialize the slices to keep them stable.
        sliced = materialize(partitioned.withColumn("_slice", slice_id)).rows
        return cls(keys, order, rows.where(~is_hot), sliced)

    def measure(self, **measures: WindowMeasure) -> Self:
        """Add a column for each measure."""
        whole = _apply_measures(self.whole, self.keys, self.order, measures)
        sliced = self.sliced and _apply_measures_by_slice(
            self.sliced, self.order, measures
        )
        return replace(self, whole=whole, sliced=sliced)

    def where(self, condition: Column) -> Self:
        """Filter rows by `condition`. Subsequent measures use only the remaining rows."""
        sliced = self.sliced and self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return the rows of hot and non-hot keys as a single DataFrame."""
        return (
            self.whole.unionByName(self.sliced.drop("_slice"))
            if self.sliced
            else self.whole
        )


def add_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a column for each measure, partitioning by `keys` and sorting ascending by `order_by`."""
    return OrderedRows.of(rows, keys, order_by, hot).measure(**measures).rows()


def join_as_of(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, tie_break: str
) -> DataFrame:
    """Add an `event` struct with the key's latest event at or before each row's `time`, or null.

    Ties between events go to the largest integer `tie_break`. Events with a null time sort first.
    Rows and events are unioned and sorted rather than joined, so the cost per key scales with the
    sum of their counts rather than the product.
    """

    def prepare_side(df: DataFrame, name: str, tie: Column) -> DataFrame:
        rank = struct(
            lit(name == "_row").alias("is_row"), tie.cast("bigint").alias("tie")
        )
        return df.select(*keys, time, rank.alias("_rank"), struct("*").alias(name))

    # Break ties by hash so that rows with the same time can be split across slices.
    unioned = prepare_side(rows, "_row", xxhash64(*rows.columns)).unionByName(
        prepare_side(events, "_event", col(tie_break)), allowMissingColumns=True
    )
    ordered = OrderedRows.of(unioned, keys, [time, "_rank"])
    matched = ordered.measure(event=latest_before(col("_event"))).rows()
    return matched.where("_rank.is_row").select("_row.*", "event")


def _apply_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    return rows.withColumns(
        {
            name: measure.within(measure.value, keys, order_by)
            for name, measure in measures.items()
        }
    )


def _apply_measures_by_slice(
    sliced: DataFrame, order_by: Sequence[str], measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    items = measures.items()
    totals = sliced.groupBy("_slice").agg(
        *[m.total(m.value, struct(*order_by)).alias(name) for name, m in items]
    )
    carry_measures = {
        f"_carried_{name}": replace(m, value=col(name)) for name, m in items
    }
    carried = _apply_measures(
        totals, ["_slice.key"], ["_slice.number"], carry_measures
    ).drop(*measures)
    combined = {
        name: m.combine(col(name), col(f"_carried_{name}")) for name, m in items
    }
    # Safe to broadcast: `carried` has at most one row per range partition plus one per hot key.
    return (
        _apply_measures(sliced, ["_slice"], order_by, measures)
        .join(broadcast(carried), "_slice")
        .withColumns(combined)
        .drop(*carry_measures)
    )


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Sort globally and prepend a column `name` of consecutive row numbers starting at 1.

    Each range partition is sorted and numbered independently, then offset by the row count of the
    preceding partitions. The result keeps these partitions, in order. Adaptive query execution
    chooses the partition count unless `partitions` is given.
    """
    # Using the source partition as the last range key lets duplicate rows span several partitions.
    tagged = rows.withColumn("_source", spark_partition_id())
    ranges = tagged.repartitionByRange(
        *([partitions] if partitions else []), *order_by, "_source"
    )
    observed, observation = observe(
        ranges.drop("_source")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        ),
        sizes=histogram_numeric("_range", lit(_MOST_PARTITIONS)),
    )
    checkpointed = checkpoint(observed)
    sizes = {
        int(partition_id): int(size)
        for partition_id, size in observation.get["sizes"] or []
    }
    counts = [
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    ]
    offsets = expr(
        f"array({', '.join(f'{start}L' for start in accumulate(counts, initial=1))})"
    )
    row_number = offsets[col("_range")] + col("_place").bitwiseAND(_PLACE_MASK)
    return checkpointed.select(row_number.alias(name), *rows.columns)
