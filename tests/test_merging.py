"""Tests for merging by key, in the session catalog and via ``MERGE INTO`` in a catalog plugin."""

import pytest

from smeltery.warehouse import MergeCounts, MergeRule
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    to_multiset,
    append_failing_row,
    make_df,
)

TABLE = "demo.merged"
SCHEMA = "id int, text string, version int"
TARGET_ROWS = [
    (1, "same", 5),
    (2, None, 5),
    (3, "old", 5),
    (4, "doomed", 5),
    (5, "untouched", 5),
]


@pytest.fixture(params=["warehouse", "catalog"])
def tables(spark, request):
    warehouse = request.getfixturevalue(request.param)
    warehouse.publish(make_df(spark, SCHEMA, TARGET_ROWS), TABLE)
    return warehouse


def test_merge_inserts_updates_and_deletes_idempotently(spark, tables):
    upserts = [(1, "same", 5), (2, None, 5), (3, None, 5), (6, "new", 1)]
    deletes = [(4, None, None, True), (7, "absent", 1, True)]
    source_df = make_df(
        spark, f"{SCHEMA}, gone boolean", [(*row, False) for row in upserts] + deletes
    )
    rule = MergeRule("id", delete_if="gone")
    assert tables.merge(source_df, TABLE, rule) == MergeCounts(
        inserted=1, updated=1, deleted=1
    )
    assert tables.merge(source_df, TABLE, rule) == MergeCounts()
    assert to_multiset(tables.read(TABLE)) == to_multiset(
        [*upserts, (5, "untouched", 5)]
    )


def test_merge_changes_target_row_only_if_source_is_newer(spark, tables):
    changes = [(1, "older", 4, False), (2, "tied", 5, False), (3, "newer", 6, False)]
    changes += [(4, None, 6, True), (5, None, 4, True)]
    source_df = make_df(spark, f"{SCHEMA}, gone boolean", changes)
    rule = MergeRule("id", delete_if="gone", newer_by=["version"])
    assert tables.merge(source_df, TABLE, rule) == MergeCounts(updated=1, deleted=1)
    assert to_multiset(tables.read(TABLE)) == to_multiset(
        [*TARGET_ROWS[:2], (3, "newer", 6), TARGET_ROWS[4]]
    )


def test_failed_or_empty_merge_leaves_target_unchanged(spark, tables):
    source_df = make_df(spark, SCHEMA, [(1, "changed", 6)])
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        tables.merge(append_failing_row(source_df), TABLE, MergeRule("id"))
    assert (
        tables.merge(source_df.where("false"), TABLE, MergeRule("id")) == MergeCounts()
    )
    assert to_multiset(tables.read(TABLE)) == to_multiset(TARGET_ROWS)
