"""Near-duplicate detection using MinHash LSH banding with sequential Bayesian verification.

1. A single scan computes each text's digest and band buckets. Texts with identical shingle sets are
   deduplicated before the next step.
2. Only ids are shuffled to find buckets with multiple texts. A bucket's smallest id is its leader,
   and buckets with the same leader form one group, so a text is shuffled once per leader rather
   than once per band. Only these texts are reread to compute signatures and full shingle sets.
3. Each task verifies a group's candidate pairs, skips pairs that are already connected, and emits
   one edge per text. Candidate pairs are never shuffled.
4. A large group is hash-partitioned into stripes, which connects most of it at linear cost. Texts
   still outside its main component are compared with all others in tiles, so no group is capped.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    nvl,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from smeltery.llm.arrays import (
    matrix_to_column,
    column_to_matrix,
    slice_text_batches,
    rebatch_by_group,
)
from smeltery.llm.corpus import (
    select_ids_and_texts,
    lookup_stored,
    materialize_step,
    join_doc_results,
)
from smeltery.llm.groups import Batches, assign_to_tiles, find_min_component_ids
from smeltery.llm.minhash import (
    PairVerifier,
    SimilarityConfig,
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from smeltery.sources.scratch import MaterializedResult

# When sizing stripes, a text with more shingles than this counts as multiple texts.
_SHINGLES_PER_TEXT = 4096
_VERIFICATION_COLUMNS = ("bands", "signature", "shingles")


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    stripe_texts: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component id is the smallest id in the text's connected component, and the text with that id
    is kept. Every edge is verified on the full shingle sets. `stripe_texts` limits the load per
    task and does not affect the result.

    Null texts and texts without words have no edges. Rows with a null id have no edges and are
    kept. Rows that share an id are treated as one document with the edges of all their texts. Texts
    are never truncated, other columns are ignored, and empty input produces no rows.
    """
    texts = select_ids_and_texts(docs)
    sketches = materialize_step(_compute_sketches(texts, config)).rows
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicate_digests = materialize_step(
        valid_sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .where("original < last")
        .drop("last")
    )
    with_original = lookup_stored(valid_sketches, duplicate_digests, "digest")
    is_duplicate = nvl(col("doc_id") > col("original"), lit(False))
    duplicate_edges = with_original.where(is_duplicate).select(
        col("doc_id").alias("a"), col("original").alias("b")
    )

    groups = _find_candidate_groups(with_original.where(~is_duplicate), stripe_texts)
    candidates = lookup_stored(texts, groups, "doc_id").where(isnotnull("groups"))
    features = materialize_step(_compute_verification_columns(candidates, config))
    members = features.rows.select(
        "doc_id", "load", *_VERIFICATION_COLUMNS, inline("groups")
    )
    components = find_min_component_ids(
        _link_within_stripes(members, config).union(duplicate_edges)
    )
    labelled = _relabel(sketches.select("doc_id", "n_shingles"), "doc_id", components)
    if groups.figures["striped"]:
        cross_stripe_edges = materialize_step(
            _link_across_stripes(members, components, config)
        )
        if cross_stripe_edges.count:
            labelled = _relabel(
                labelled, "label", find_min_component_ids(cross_stripe_edges.rows)
            )
    features.folder.remove()
    is_canonical = col("doc_id").eqNullSafe(col("label")).alias("kept")
    return labelled.select(
        "doc_id", "n_shingles", col("label").alias("component_id"), is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per component from `find_near_duplicates`, preserving all columns.

    Rows that share a kept id are deduplicated, with ties broken by row content. Rows with a null id
    are always kept.
    """
    duplicate_ids = materialize_step(
        find_near_duplicates(docs, config)
        .groupBy("doc_id", "kept")
        .count()
        .where("NOT kept OR count > 1")
        .drop("count"),
        repeated=count_if("kept"),
    )
    flagged_docs = join_doc_results(docs, duplicate_ids)
    deduplicated = flagged_docs.where(isnull("kept")).select("row")
    if duplicate_ids.figures["repeated"]:
        canonical_row = min_by("row", to_json("row")).alias("row")
        deduplicated = deduplicated.union(
            flagged_docs.where("kept")
            .groupBy("doc_id")
            .agg(canonical_row)
            .select("row")
        )
    return deduplicated.select("row.*")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            shingles, offsets = compute_shingle_sets(
                batch["text"], config.shingle_words
            )
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b])
                for a, b in pairwise(offsets.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": digests,
                    "bands": matrix_to_column(
                        compute_band_keys(shingles, offsets, config)
                    ),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _find_candidate_groups(
    unique_sketches: DataFrame, stripe_texts: int
) -> MaterializedResult:
    """Return texts that share a bucket, with ``load`` (in stripes) and ``groups`` (by leader)."""
    bucket_entries = unique_sketches.select(
        "doc_id", "n_shingles", explode("bands").alias("bucket")
    )
    shared_buckets = materialize_step(
        bucket_entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("texts"))
        .where("texts > 1")
        .drop("texts")
    )
    load = greatest(col("n_shingles") / _SHINGLES_PER_TEXT, lit(1)) / stripe_texts
    members = materialize_step(
        lookup_stored(bucket_entries, shared_buckets, "bucket")
        .where(isnotnull("leader"))
        .groupBy("leader", "doc_id")
        .agg(F.max(load).alias("load"))
    ).rows
    large_groups = materialize_step(
        members.groupBy("leader")
        .agg(ceil(F.sum("load")).alias("stripes"))
        .where("stripes > 1")
    )
    group = struct("leader", nvl("stripes", lit(1)).alias("stripes"))
    return materialize_step(
        lookup_stored(members, large_groups, "leader")
        .groupBy("doc_id")
        .agg(F.max("load").alias("load"), collect_list(group).alias("groups")),
        striped=count_if(array_max("groups.stripes") > 1),
    )


def _compute_verification_columns(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Replace each text with the band keys, signature and shingles needed for verification."""

    def compute_features(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            shingles, offsets = compute_shingle_sets(
                batch["text"], config.shingle_words
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", "load", "groups")},
                    "bands": matrix_to_column(
                        compute_band_keys(shingles, offsets, config)
                    ),
                    "signature": matrix_to_column(
                        compute_signatures(shingles, offsets)
                    ),
                    "shingles": pa.ListArray.from_arrays(
                        offsets, shingles.view(np.int64)
                    ),
                }
            )

    return candidates.mapInArrow(
        compute_features,
        "doc_id bigint, load double, groups array<struct<leader: bigint, stripes: bigint>>, "
        "bands array<bigint>, signature array<smallint>, shingles array<bigint>",
    )


def _link_within_stripes(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find the edges within each stripe of each group, replicating the leader to every stripe."""
    hashed_stripe = array(pmod(xxhash64("leader", "doc_id"), "stripes"))
    all_stripes = sequence(lit(0).cast("bigint"), col("stripes") - 1)
    tiles = members.select(
        "leader",
        explode(
            when(col("doc_id") == col("leader"), all_stripes).otherwise(hashed_stripe)
        ).alias("tile"),
        col("doc_id").alias("label"),
        lit(True).alias("asks"),
        lit(True).alias("answers"),
        *_VERIFICATION_COLUMNS,
    )
    partition_keys = ("leader", "tile")
    return _link_within_tiles(
        tiles.repartition(*partition_keys).sortWithinPartitions(*partition_keys), config
    )


def _link_across_stripes(
    members: DataFrame, components: MaterializedResult, config: SimilarityConfig
) -> DataFrame:
    """Find the edges between components that were missed by splitting large groups into stripes."""
    labelled = _relabel(members.where("stripes > 1"), "doc_id", components)
    component_loads = labelled.groupBy("leader", "label").agg(
        F.sum("load").alias("load")
    )
    disconnected_groups = materialize_step(
        component_loads.groupBy("leader")
        .agg(
            max_by("label", "load").alias("main"),
            ceil(F.sum("load") - F.max("load")).alias("ask_stripes"),
        )
        .where("ask_stripes > 0")
    )
    candidates = (
        lookup_stored(labelled, disconnected_groups, "leader")
        .where(isnotnull("main"))
        .withColumnRenamed("stripes", "answer_stripes")
    )
    is_outside_main = col("label") != col("main")
    return _link_within_tiles(
        assign_to_tiles(candidates, "doc_id", is_outside_main, lit(True)), config
    )


def _link_within_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return an edge from each label to the smallest label connected to it within a tile."""
    verifier = PairVerifier(config)

    def find_edges(batches: Batches) -> Batches:
        for batch, tile_offsets in rebatch_by_group(batches, ["leader", "tile"]):
            old_labels = batch["label"].to_numpy()
            new_labels = _merge_labels(batch, tile_offsets, verifier)
            edges = np.unique(
                np.stack([old_labels, new_labels], axis=1)[old_labels != new_labels],
                axis=0,
            )
            yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})

    return tiles.mapInArrow(find_edges, "a bigint, b bigint")


def _merge_labels(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, verifier: PairVerifier
) -> np.ndarray:
    labels = batch["label"].to_numpy().copy()
    is_query, is_target = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("asks", "answers")
    )
    bands = column_to_matrix(batch["bands"])
    signatures = column_to_matrix(batch["signature"])
    shingles = batch["shingles"].values.to_numpy().view(np.uint64)
    shingle_sets = [
        shingles[a:b] for a, b in pairwise(batch["shingles"].offsets.to_pylist())
    ]
    for start, end in pairwise(tile_offsets.tolist()):
        tile_rows = np.arange(start, end)
        tile_labels = labels[start:end]
        target_rows = tile_rows[is_target[tile_rows]]
        for query in tile_rows[is_query[tile_rows]]:
            unlinked_rows = target_rows[labels[target_rows] != labels[query]]
            if is_target[query]:
                unlinked_rows = unlinked_rows[
                    (unlinked_rows > query) | ~is_query[unlinked_rows]
                ]
            candidates = unlinked_rows[
                (bands[unlinked_rows] == bands[query]).any(axis=1)
            ]
            for candidate in verifier.survivors(signatures, query, candidates):
                low, high = sorted((labels[query], labels[candidate]))
                if low != high and verifier.confirms(
                    shingle_sets[query], shingle_sets[candidate]
                ):
                    tile_labels[tile_labels == high] = low
    return labels


def _relabel(df: DataFrame, node_col: str, components: MaterializedResult) -> DataFrame:
    """Set ``label`` to the component id of `node_col`, or to the node id if it has no edges."""
    joined = lookup_stored(df.withColumn("node", col(node_col)), components, "node")
    return joined.withColumn("label", nvl("component_id", "node")).drop(
        "node", "component_id"
    )
