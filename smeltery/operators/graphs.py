"""Iterative graph operators: transitive link resolution and connected components.

Both operators need a number of passes logarithmic in the length of the longest path. Each pass is
materialized to scratch storage, which truncates lineage and limits recomputation after an executor
failure to one pass.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from smeltery.operators.skew import lookup_join
from smeltery.sources.scratch import MaterializedResult, materialize


def follow_links(links: DataFrame) -> DataFrame:
    """Resolve each `node` to the end of its chain by following its single, nullable `next` link.

    Returns every `node` with `last`, the first node on its path that has no row in `links`, and the
    number of `hops` to reach it. Both are null if the path ends in a null link or enters a cycle.
    In the latter case, `loops` is true.

    Uses pointer jumping: each pass doubles the distance covered by every unresolved node.
    """
    initial_df = links.select(
        "node",
        "next",
        lit(1).cast("bigint").alias("hops"),
        isnull("next").alias("done"),
    )
    state = materialize(initial_df, done=count_if("done"))
    # Each pass resolves at least the pending node closest to the end of its chain. If a pass
    # resolves none, all remaining nodes lead into cycles.
    prev_done_count = -1
    while prev_done_count < state.figures["done"] < state.count:
        prev_done_count = state.figures["done"]
        prev_state = state
        advanced = _jump_pointers(state.rows.where(~col("done")), state)
        state = materialize(
            state.rows.where("done").unionByName(advanced), done=count_if("done")
        )
        prev_state.folder.remove()
    reached_terminal = col("done") & isnotnull("next")
    return state.rows.select(
        "node",
        when(reached_terminal, col("next")).alias("last"),
        when(reached_terminal, col("hops")).alias("hops"),
        (~col("done")).alias("loops"),
    )


def _jump_pointers(unresolved_df: DataFrame, state: MaterializedResult) -> DataFrame:
    node_state = struct("next", "hops", "done")
    targets = state.rows.select(col("node").alias("next"), node_state.alias("target"))
    has_target = isnotnull("target")
    return lookup_join(unresolved_df, targets, ["next"], table_rows=state.count).select(
        "node",
        when(has_target, col("target.next")).otherwise(col("next")).alias("next"),
        (col("hops") + coalesce("target.hops", lit(0))).alias("hops"),
        (~has_target | col("target.done")).alias("done"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component` representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node merges into the node with the smallest hash among itself and its
    neighbours, and edges are relabelled until none remain. The graph shrinks by a constant factor
    per pass regardless of node numbering, and adjacency lists are never collected.
    """
    graph = materialize(edges.select("a", "b"))
    mappings: list[MaterializedResult] = []
    while graph.count or not mappings:
        mapping = materialize(
            _choose_representatives(graph.rows, passes_done=len(mappings))
        )
        mappings.append(mapping)
        prev_graph = graph
        graph = materialize(
            _rename(_rename(graph.rows, "a", mapping), "b", mapping)
            .where(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )
        prev_graph.folder.remove()
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = replace(mapping, rows=_rename(mapping.rows, "component", labels))
    return materialize(labels.rows).rows


def _choose_representatives(edges: DataFrame, passes_done: int) -> DataFrame:
    """Map each node to the node with the smallest rank among itself and its neighbours.

    The first pass ranks by node id, which immediately contracts any star centred on its smallest
    node. Later passes rank by hash and use each seed twice: in one pass a hub adopts the smallest
    rank in its neighbourhood, and in the next that rank propagates to its other neighbours.
    """
    seed = lit((passes_done - 1) // 2)
    rank_a, rank_b = (
        xxhash64(seed, name) if passes_done else col(name) for name in ("a", "b")
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("winner"),
        least(rank_a, rank_b).alias("lot"),
    )
    return endpoints.groupBy("node").agg(min_by("winner", "lot").alias("component"))


def _rename(df: DataFrame, column: str, mapping: MaterializedResult) -> DataFrame:
    """Replace each node in `column` with its representative from `mapping`, if it has one."""
    lookup = mapping.rows.select(
        col("node").alias(column), col("component").alias("_renamed")
    )
    joined = lookup_join(df, lookup, [column], table_rows=mapping.count)
    return joined.withColumn(column, coalesce("_renamed", column)).select(*df.columns)
