"""Row-level merge semantics shared by all warehouse implementations."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, struct

from smeltery.functions.labels import first_matching_label

EFFECT = "_effect"


@dataclass(frozen=True)
class MergeCounts:
    """Counts of the rows changed by a merge. No-op updates are not counted."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0

    @classmethod
    def aggregates(cls) -> dict[str, Column]:
        """Return the aggregates that compute these counts from the output of `MergeRule.pair`."""
        return {
            field.name: count_if(col(EFFECT) == field.name) for field in fields(cls)
        }


@dataclass(frozen=True)
class MergeRule:
    """Defines how source rows are merged into a target table.

    Attributes:
        key: the merge key column. Must be unique and non-null on both sides.
        delete_if: an additional boolean source column that flags a row for deletion.
        newer_by: optional ordering columns. A source row supersedes a target row only if it
            compares greater on these columns.
        tombstones: whether to store deletes as tombstone rows, so that an older, late-arriving
            row can't undo them. The target table then also has the `delete_if` column.
    """

    key: str
    delete_if: str | None = None
    newer_by: Sequence[str] = ()
    tombstones: bool = False

    def removes(self) -> Column:
        """Return a predicate for the joined rows that hard-delete their target row."""
        return (col(EFFECT) == "deleted") & lit(not self.tombstones)

    def pair(self, target_df: DataFrame, source_df: DataFrame, how: str) -> DataFrame:
        """Join on the key and return `old` and `new` structs with the merge `EFFECT`, if any."""
        row_struct = struct(*target_df.columns)
        delete_flag = col(self.delete_if) if self.delete_if else lit(False)
        changes_df = source_df.select(
            self.key, row_struct.alias("new"), delete_flag.alias("is_delete")
        )
        joined_df = target_df.select(self.key, row_struct.alias("old")).join(
            changes_df, self.key, how
        )

        old = col("old")
        new = col("new")
        is_delete = col("is_delete")
        is_superseded = old.isNotNull()
        if self.newer_by:
            is_superseded &= self._age(new) > self._age(old)
        was_active = (
            old.isNotNull() & ~old[self.delete_if]
            if self.tombstones
            else old.isNotNull()
        )
        should_apply = old.isNull() | is_superseded
        effects = {
            "inserted": should_apply & ~was_active & ~is_delete,
            "deleted": should_apply & was_active & is_delete,
            "updated": should_apply & was_active & (old != new),
            "noted": should_apply & ~was_active & lit(self.tombstones),
        }
        return joined_df.select(old, new, first_matching_label(effects).alias(EFFECT))

    def _age(self, row_struct: Column) -> Column:
        return struct(*[row_struct[name].alias(name) for name in self.newer_by])
