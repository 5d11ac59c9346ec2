"""Co-locate related rows in tasks without any task having to hold a group of unbounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    nvl,
    pmod,
    sequence,
    when,
    xxhash64,
)

from smeltery.llm.arrays import find_run_offsets
from smeltery.llm.corpus import lookup_stored, materialize_step
from smeltery.operators.graphs import connected_components
from smeltery.sources.scratch import MaterializedResult

Batches = Iterator[pa.RecordBatch]


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    process_group: Callable[..., Batches],
    schema: str,
    order_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Call ``process_group(*key, batches)`` for each key, streaming its rows sorted by `order_by`.

    Set `num_partitions` when rows are few but expensive to process, which Spark cannot infer.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            for start, end in pairwise(find_run_offsets(*key_columns).tolist()):
                yield [batch[key][start].as_py() for key in keys], batch.slice(
                    start, end - start
                )

    def process_partition(batches: Batches) -> Batches:
        for key, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from process_group(*key, map(itemgetter(1), group))

    shuffled_df = (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
    return shuffled_df.sortWithinPartitions(*keys, *order_by).mapInArrow(
        process_partition, schema
    )


def assign_to_tiles(
    members: DataFrame, id_col: str, asks: Column, answers: Column
) -> DataFrame:
    """Split each ``leader``'s group into tiles so each query-candidate pair is in exactly one tile.

    Query rows (`asks`) are hashed into ``ask_stripes`` buckets and candidate rows (`answers`) into
    ``answer_stripes`` buckets; a ``tile`` pairs one bucket of each. The output columns ``asks`` and
    ``answers`` flag a row's roles in its tile. The result is partitioned and sorted by leader and
    tile.
    """
    height = col("ask_stripes")
    width = col("answer_stripes")
    row_start = pmod(xxhash64("leader", id_col), height) * width
    grid_col = pmod(xxhash64("leader", id_col), width)
    query_tiles = when(asks, sequence(row_start, row_start + width - 1))
    candidate_tiles = when(
        answers, sequence(grid_col, grid_col + (height - 1) * width, width)
    )
    tile = col("tile")
    tiles = array_union(nvl(query_tiles, array()), nvl(candidate_tiles, array()))
    return (
        members.withColumn("tile", explode(tiles))
        .withColumns(
            {
                "asks": asks & tile.between(row_start, row_start + width - 1),
                "answers": answers & (tile % width == grid_col),
            }
        )
        .drop("ask_stripes", "answer_stripes")
        .repartition("leader", "tile")
        .sortWithinPartitions("leader", "tile")
    )


def find_min_component_ids(edges: DataFrame) -> MaterializedResult:
    """Label each ``node`` with the smallest node in its connected component, as ``component_id``.

    `edges` holds undirected edges in columns ``a`` and ``b``.
    """
    labels = connected_components(edges)
    min_ids = materialize_step(
        labels.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return materialize_step(
        lookup_stored(labels, min_ids, "component").select("node", "component_id")
    )
