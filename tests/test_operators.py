"""Tests for the generic operators against plain Python, using random and hand-picked rows."""

from collections import defaultdict
from itertools import combinations, groupby, product
from random import Random
from time import perf_counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lit, spark_partition_id

from smeltery import settings
from smeltery.operators import ordering, typos
from smeltery.operators.graphs import connected_components, follow_links
from smeltery.operators.grouping import max_row_per_key, min_per_key
from smeltery.operators.skew import (
    find_hot_keys,
    is_hot_key,
    lookup_join,
    ensure_parallelism,
)
from smeltery.operators.typos import one_edit_pairs
from tests.brute_force import is_one_edit_apart
from tests.support import to_multiset, make_df, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Yield 30,000 rows, a third with key 0 and the rest with unique keys."""
    shuffle_conf = {
        settings.HOT_KEY_ROWS: 2000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 16,
    }
    with settings.configured(spark, shuffle_conf):
        yield spark.range(30_000).select(
            "id", expr("if(id % 3 = 0, 0, id)").alias("key")
        )


def max_partition_size(df) -> int:
    return max(
        to_multiset(
            row[:1] for row in df.select(spark_partition_id(), "*").collect()
        ).values()
    )


def test_min_and_max_per_key_take_values_from_a_single_row(spark):
    unique_key_rows = [(2, None, None), (None, "a", 1)]
    duplicate_key_rows = [(1, None, 1), (1, "b", None), (1, "b", 7), (1, "c", 0)]
    df = make_df(
        spark, "key int, x string, y int", duplicate_key_rows + unique_key_rows
    )
    assert to_multiset(min_per_key(df, ["key"], ["x", "y"])) == to_multiset(
        [(1, "b", 7), *unique_key_rows]
    )
    assert to_multiset(max_row_per_key(df, ["key"], ["x"])) == to_multiset(
        [(1, "c", 0), *unique_key_rows]
    )


def test_ensure_parallelism_repartitions_only_with_fewer_files_than_cores(
    spark, tmp_path
):
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in {1, num_cores}:
        path = str(tmp_path / f"{num_files} files")
        spark.range(num_cores, numPartitions=num_files).write.parquet(path)
        assert (
            "Exchange"
            in get_physical_plan(ensure_parallelism(spark.read.parquet(path)))
        ) == (num_files < num_cores)


def test_only_keys_above_the_threshold_are_hot(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert to_multiset(
        skewed.where(is_hot_key(["key"], hot_keys)).select("key").distinct()
    ) == to_multiset([(0,)])
    assert find_hot_keys(skewed.where("key > 0"), ["key"]) == ()


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_salts_hot_key_and_preserves_all_rows(spark, skewed, hot_key):
    df = skewed.replace(0, hot_key, "key")
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, ["key"])
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", "left"))
    assert max_partition_size(joined_df) < 4000


def test_lookup_join_broadcasts_only_tables_known_to_be_small(spark, skewed):
    lookup_df = spark.range(10).select(col("id").alias("key"))
    assert "Broadcast" in get_physical_plan(
        lookup_join(skewed, lookup_df, ["key"], table_rows=10)
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(skewed, lookup_df, ["key"], table_rows=10**9)
    )
    assert "Broadcast" not in get_physical_plan(lookup_join(skewed, lookup_df, ["key"]))


def test_salted_lookup_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError):
        lookup_join(skewed, make_df(spark, "key int", [(0,)]), ["key"])


def test_window_measures_match_python_reference(spark, either_scale):
    rng = Random(3)
    keys = ["hot"] * 6 + [None, None, "warm"]
    rows = [
        (rng.choice(keys), position, rng.randint(-9, 99)) for position in range(200)
    ]
    rows += [("alone", 0, 1), ("pair", 0, 2), ("pair", 1, 3)]
    value_col = col("value")
    measures = {
        "before": ordering.previous_value(value_col),
        "after": ordering.next_value(value_col),
        "total": ordering.sum_before(value_col),
        "least": ordering.min_after(value_col),
    }
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        group = list(group)
        values = [row[2] for row in group]
        for i, row in enumerate(group):
            padded = [None, *values, None]
            following = values[i + 1 :]
            neighbours = padded[i], padded[i + 2]
            expected.append(
                (*row, *neighbours, sum(values[:i]), min(following, default=None))
            )
    df = make_df(spark, "key string, place int, value int", rng.sample(rows, len(rows)))
    assert to_multiset(
        ordering.add_window_measures(df, ["key"], ["place"], measures)
    ) == to_multiset(expected)


def test_as_of_join_matches_brute_force(spark, either_scale):
    rng = Random(4)
    keys = ["hot"] * 5 + ["warm", "other"]
    events = [
        (rng.choice(keys), rng.choice([None, *range(5, 30)]), n) for n in range(40)
    ]
    rows = [(rng.choice([*keys, "eventless"]), rng.randrange(35)) for _ in range(200)]

    def get_latest_event(key, time):
        candidates = [
            event for event in events if event[0] == key and (event[1] or 0) <= time
        ]
        return max(
            candidates, key=lambda event: (event[1] or 0, event[2]), default=None
        )

    joined_df = ordering.join_as_of(
        make_df(spark, "key string, time int", rows),
        make_df(spark, "key string, time int, number int", events),
        keys=["key"],
        time="time",
        tie_break="number",
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, get_latest_event(*row)) for row in rows
    )


def test_min_per_key_partially_aggregates_hot_key_before_shuffle(skewed):
    df = skewed.withColumn("period", col("id") % 2)
    min_df = min_per_key(df, ["key", "period"], ["id"])
    assert to_multiset(min_df) == to_multiset(
        df.groupBy("key", "period").agg(F.min("id"))
    )
    plan = get_physical_plan(
        min_df.select(lag("id").over(Window.partitionBy("key").orderBy("period")))
    )
    assert plan.index("partial_min") < plan.index(") Exchange")


def test_window_measures_split_hot_key_across_partitions(skewed):
    measures = {"before": ordering.sum_before(lit(1))}
    assert (
        max_partition_size(
            ordering.add_window_measures(skewed, ["key"], ["id"], measures)
        )
        < 4000
    )


def test_row_numbers_are_consecutive_across_duplicate_keys(skewed):
    keys_df = skewed.select("key").repartition(16)
    numbered_df = ordering.add_row_numbers(keys_df, [desc("key")], "number")
    sorted_keys = sorted((row.key for row in keys_df.collect()), reverse=True)
    assert list(map(tuple, numbered_df.collect())) == list(
        enumerate(sorted_keys, start=1)
    )
    assert max_partition_size(numbered_df) < 4000


def test_follow_links_handles_terminal_nodes_null_links_and_cycles(spark, either_scale):
    rng = Random(5)
    links = {node: rng.choice([None, *range(70)]) for node in range(60)}
    links |= {node: node + 1 for node in range(1000, 1100)}
    links |= {node: 1050 for node in range(2000, 2040)}
    links |= {3000: 3000, 3001: 3002, 3002: 3003, 3003: 3001, 3004: 3001}

    def traverse(start):
        node, visited = start, set()
        while node in links and node not in visited:
            visited.add(node)
            node = links[node]
        is_resolved = node is not None and node not in visited
        return (
            (start, node, len(visited), False)
            if is_resolved
            else (start, None, None, node in visited)
        )

    paths_df = follow_links(make_df(spark, "node int, next int", links.items()))
    assert to_multiset(paths_df) == to_multiset(map(traverse, links))


def test_connected_components_match_python_reference(spark, either_scale):
    rng = Random(7)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(100)]
    edges += [(node, node + 1) for node in range(1000, 1100)]
    edges += [(-1, node) for node in range(2000, 2100)] + [
        (5000, 5000),
        (6000, 6001),
        (6001, 6000),
    ]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        merged = expected[src] | expected[dst]
        expected.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, "a int, b int", edges)
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )


@pytest.mark.parametrize("block", [1, 2, 3, typos._BLOCK])
def test_one_edit_pairs_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(typos, "_BLOCK", block)
    words = [
        "".join(letters)
        for size in range(5)
        for letters in product("aã😀", repeat=size)
    ]
    long_word = "xy" * 40
    rows = [("dense", word) for word in words]
    rows += [
        (None, word)
        for word in (
            "ab",
            "ba",
            "abc",
            "cab",
            long_word,
            long_word + "z",
            "yx" + long_word[2:],
        )
    ]
    expected = [
        (left, right) if left[1] < right[1] else (right, left)
        for left, right in combinations(rows, 2)
        if left[0] == right[0] and is_one_edit_apart(left[1], right[1])
    ]
    pairs_df = one_edit_pairs(
        make_df(spark, "kind string, word string", rows), "word", ["kind"]
    )
    assert to_multiset(pairs_df) == to_multiset(expected)


@pytest.mark.parametrize("length", [6000, 100_000])
def test_one_edit_pairs_detects_edit_at_end_of_long_string(spark, length):
    text = "".join(Random(9).choices("abcdé ", k=length))
    df = make_df(
        spark,
        "kind int, word string",
        [(1, text + suffix) for suffix in ("xy", "yx", "zz")],
    )
    pairs = one_edit_pairs(df, "word", ["kind"]).collect()
    assert [(pair.a.word[-2:], pair.b.word[-2:]) for pair in pairs] == [("xy", "yx")]


def test_one_edit_pairs_scales_to_long_runs_of_one_character(spark):
    df = make_df(
        spark, "kind int, word string", [(1, "A" * 100_000), (1, "A" * 100_001)]
    )
    start_time = perf_counter()
    [pair] = one_edit_pairs(df, "word", ["kind"]).collect()
    assert (len(pair.a.word), len(pair.b.word)) == (100_000, 100_001)
    assert perf_counter() - start_time < 60
