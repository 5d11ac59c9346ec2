"""Cluster near-duplicate embeddings using multi-probe LSH on the E8 lattice.

1. Identical vectors are deduplicated. In each hash table, every distinct vector is indexed in its
   home cell and also probes a few neighbouring cells.
2. Only keys and ids are shuffled to find cells with collisions. A cell's leader is the smallest
   member id indexed in it, and cells with the same leader form one candidate group. A vector is
   therefore shuffled once per leader, and not at all if it has no collisions.
3. Groups are split into tiles of bounded size. A task checks a tile's cosine similarities with one
   matrix multiplication and returns a row per linked vector, not per link. A pair counts only in
   the first cell where it collides, so links are counted exactly once without being materialized.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    exists,
    forall,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from smeltery.llm.arrays import (
    matrix_to_column,
    column_to_matrix,
    combine_hashes,
    split_rows_by_size,
    rebatch_by_group,
)
from smeltery.llm.corpus import lookup_stored, materialize_step
from smeltery.llm.groups import Batches, assign_to_tiles, find_min_component_ids
from smeltery.llm.lattice import LatticeHash
from smeltery.sources.scratch import MaterializedResult

_LATTICE_BATCH_SIZE = 16_000
_TILE_BATCH_SIZE = 1024


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    miss_probability: float = 0.005,
    num_probes: int = 4,
    stripe_vectors: int = 512,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= `threshold`.

    Returns each row's ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether the row has that id). Pairs below the threshold are never
    linked. A pair exactly at the threshold is missed with `miss_probability`, and more similar
    pairs far less often. `stripe_vectors` limits the work per task without affecting the result.

    A row is never linked if its id or label is null, or if its vector is null, all zeros, or
    contains a null or non-finite value. Vectors of different dimensions never link. Rows with the
    same id share a component. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1):
        raise ValueError("threshold must lie in (0, 1] and miss_probability in (0, 1)")
    digests_df = _with_digests(vectors)
    distinct = materialize_step(
        digests_df.where(isnotnull("digest"))
        .groupBy("digest", "label", "vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        .withColumn("member", monotonically_increasing_id())
    )
    [max_label_count] = (
        distinct.rows.groupBy("label").count().agg(F.max("count")).first()
    )
    hasher = LatticeHash.tuned(
        threshold, miss_probability, max_label_count or 0, num_probes
    )
    hashed = materialize_step(_hash_vectors(distinct.rows, hasher))
    groups = _find_candidate_groups(hashed.rows, num_probes, stripe_vectors)
    members = lookup_stored(hashed.rows, groups, "member")
    tiles = assign_to_tiles(
        members.select("*", inline("groups")).drop("groups"),
        "member",
        asks=lit(True),
        answers=size("home_tables") > 0,
    )
    links = materialize_step(_verify_candidates(tiles, hasher.tables, threshold)).rows
    hashed.folder.remove()

    link_counts = materialize_step(
        links.groupBy("member").agg(F.sum("links").alias("links"))
    )
    n_links = (nvl("links", lit(0)) + col("copies") - 1).alias("n_links")
    linked = materialize_step(
        lookup_stored(distinct.rows, link_counts, "member")
        .select("digest", col("node").alias("original"), n_links)
        .where("n_links > 0")
    )
    distinct.folder.remove()
    nodes = materialize_step(
        lookup_stored(
            digests_df.select(col("vec_id").alias("node"), "digest"), linked, "digest"
        )
    ).rows
    edges = (
        links.select("a", "b").union(nodes.select("node", "original")).where("a != b")
    )
    component = nvl("component_id", "node")
    return lookup_stored(nodes, find_min_component_ids(edges), "node").select(
        col("node").alias("vec_id"),
        nvl("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def _with_digests(vectors: DataFrame) -> DataFrame:
    """Add a 128-bit ``digest`` of each row's label and vector, or null for invalid rows."""
    vector = col("vector")
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("label")
        & forall(vector, lambda value: F.abs(value) < float("inf"))
        & exists(vector, lambda value: value != 0)
    )
    digest_parts = [
        xxhash64(lit(part), "label", vector).alias(part) for part in ("high", "low")
    ]
    return vectors.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        "label",
        col("embedding").cast("array<double>").alias("vector"),
    ).withColumn("digest", when(is_valid, struct(*digest_parts)))


def _hash_vectors(distinct: DataFrame, hasher: LatticeHash) -> DataFrame:
    """L2-normalize each vector as ``unit`` and compute its lattice cell keys as ``cells``."""
    batch_size = max(_LATTICE_BATCH_SIZE // (hasher.tables * hasher.blocks), 1)

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix = column_to_matrix(batch["vector"])
        # Scaling by a power of two first is exact, and keeps squares from overflowing.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        cells = combine_hashes(
            hasher.cells(unit_vectors).reshape(len(batch), -1),
            batch["space"].to_numpy()[:, None],
        )
        columns = {name: batch[name] for name in ("member", "node", "copies")}
        columns |= {
            "unit": matrix_to_column(unit_vectors),
            "cells": matrix_to_column(cells.view(np.int64)),
        }
        return pa.record_batch(columns)

    def hash_partition(batches: Batches) -> Batches:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                same_dim_rows = batch.filter(dims == dim)
                for start in range(0, len(same_dim_rows), batch_size):
                    yield hash_batch(same_dim_rows.slice(start, batch_size))

    namespace = xxhash64("label", size("vector")).alias("space")
    return distinct.select("member", "node", "copies", "vector", namespace).mapInArrow(
        hash_partition,
        "member bigint, node bigint, copies bigint, unit array<double>, cells array<bigint>",
    )


def _find_candidate_groups(
    hashed: DataFrame, num_probes: int, stripe_vectors: int
) -> MaterializedResult:
    """Find each colliding vector's candidate ``groups`` and the tables that index it in each."""
    slot = col("slot")
    probes = hashed.select(
        "member", posexplode("cells").alias("slot", "cell")
    ).withColumn(
        "home_table",
        when(slot % (num_probes + 1) == 0, (slot / (num_probes + 1)).cast("int")),
    )
    indexed_member = when(isnotnull("home_table"), col("member"))
    collisions = materialize_step(
        probes.groupBy("cell")
        .agg(F.min(indexed_member).alias("leader"), count("*").alias("visits"))
        .where("leader IS NOT NULL AND visits > 1")
        .drop("visits")
    )
    members = materialize_step(
        lookup_stored(probes, collisions, "cell")
        .where(isnotnull("leader"))
        .groupBy("leader", "member")
        .agg(collect_list("home_table").alias("home_tables"))
    ).rows
    num_indexed = count_if(size("home_tables") > 0)
    large_groups = materialize_step(
        members.groupBy("leader")
        .agg(
            ceil(count("*") / stripe_vectors).alias("ask_stripes"),
            ceil(num_indexed / stripe_vectors).alias("answer_stripes"),
        )
        .where("ask_stripes > 1")
    )
    stripes = [
        nvl(name, lit(1)).alias(name) for name in ("ask_stripes", "answer_stripes")
    ]
    groups = collect_list(struct("leader", "home_tables", *stripes)).alias("groups")
    return materialize_step(
        lookup_stored(members, large_groups, "leader").groupBy("member").agg(groups)
    )


def _verify_candidates(
    tiles: DataFrame, num_tables: int, threshold: float
) -> DataFrame:
    """Return the ``links`` count and a representative edge for each linked ``member`` per tile."""

    def verify_partition(batches: Batches) -> Batches:
        for batch, offsets in rebatch_by_group(batches, ["leader", "tile"]):
            for start, end in split_rows_by_size(offsets, _TILE_BATCH_SIZE):
                chunk = batch.slice(offsets[start], offsets[end] - offsets[start])
                pairs = _find_similar_pairs(
                    chunk, offsets[start : end + 1] - offsets[start], threshold
                )
                yield _aggregate_links(
                    chunk, pairs[:, _is_first_collision(chunk, num_tables, *pairs)]
                )

    return tiles.mapInArrow(
        verify_partition, "member bigint, links bigint, a bigint, b bigint"
    )


def _find_similar_pairs(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a 2 x n array of (query, indexed) row pairs with cosine similarity >= `threshold`."""
    values = batch["unit"].values.to_numpy()
    offsets = batch["unit"].offsets.to_numpy()
    is_query, is_indexed = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("asks", "answers")
    )
    pairs = []
    for start, end in pairwise(tile_offsets.tolist()):
        unit_vectors = values[offsets[start] : offsets[end]].reshape(end - start, -1)
        query_rows = np.flatnonzero(is_query[start:end])
        indexed_rows = np.flatnonzero(is_indexed[start:end])
        left, right = np.nonzero(
            unit_vectors[query_rows] @ unit_vectors[indexed_rows].T >= threshold
        )
        pairs.append(start + np.stack([query_rows[left], indexed_rows[right]]))
    return np.hstack(pairs)


def _is_first_collision(
    batch: pa.RecordBatch,
    num_tables: int,
    query_rows: np.ndarray,
    indexed_rows: np.ndarray,
) -> np.ndarray:
    """Check whether each pair first collides in this group, in the indexed vector's home cell."""
    cells = column_to_matrix(batch["cells"]).reshape(len(batch), num_tables, -1)

    def find_first_collision(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        first_table = np.full(len(queries), num_tables)
        pending = np.arange(len(queries))
        for table in range(num_tables):
            collides = (
                cells[queries[pending], table] == cells[targets[pending], table, :1]
            ).any(axis=1)
            first_table[pending[collides]], pending = table, pending[~collides]
        return first_table

    home_tables = batch["home_tables"]
    members = batch["member"].to_numpy()
    is_indexed = np.zeros((len(batch), num_tables + 1), bool)
    is_indexed[
        home_tables.value_parent_indices().to_numpy(), home_tables.flatten().to_numpy()
    ] = True
    forward = find_first_collision(query_rows, indexed_rows)
    reverse = find_first_collision(indexed_rows, query_rows)
    is_first = (forward < reverse) | (
        (forward == reverse) & (members[indexed_rows] < members[query_rows])
    )
    return is_first & is_indexed[indexed_rows, forward]


def _aggregate_links(batch: pa.RecordBatch, pairs: np.ndarray) -> pa.RecordBatch:
    """Count each linked row's links and emit an edge to the root of its connected component."""
    src, dst = pairs.ravel(), pairs[::-1].ravel()
    link_counts = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    np.add.at(link_counts, src, batch["copies"].to_numpy()[dst])
    while (unmerged := roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src[unmerged]], roots[dst[unmerged]])
        roots = roots[roots]
    linked = np.flatnonzero(link_counts)
    nodes = batch["node"].to_numpy()
    return pa.record_batch(
        [
            batch["member"].take(linked),
            link_counts[linked],
            nodes[linked],
            nodes[roots[linked]],
        ],
        ["member", "links", "a", "b"],
    )
