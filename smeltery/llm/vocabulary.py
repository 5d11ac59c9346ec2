"""Build a sharded vocabulary of all words in a corpus and encode texts as word ids.

Texts are stored in chunks of a few megabytes, each with its own list of distinct words. Only those
lists are shuffled to the shards that count words and assign ids, so frequent words do not become
hot keys. Words are identified by 63-bit hashes. Ids are assigned in descending frequency order, so
a word's count can be derived from its id.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl

from smeltery import settings
from smeltery.llm.arrays import (
    to_binary_column,
    column_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from smeltery.llm.corpus import select_ids_and_texts, materialize_step
from smeltery.llm.files import mmap_arrays, save_arrays
from smeltery.llm.groups import Batches, stream_groups
from smeltery.llm.messages import (
    MESSAGE_SCHEMA,
    address,
    decode_varints,
    gather_counts,
    concat_payloads,
    pack_messages,
    assign_shards,
    encode_varints,
    unpack_messages,
)
from smeltery.llm.words import hash_words, split_words
from smeltery.sources.folders import OwnFolder
from smeltery.sources.scratch import MaterializedResult, scratch_folder

UNKNOWN = 0
"""The id for out-of-vocabulary words."""

_CHUNK_BYTES = 5 << 20
# The end-of-text marker is counted as a word, with a hash that sorts before all others.
_END_HASH = 0


@dataclass(frozen=True)
class Vocabulary:
    """The storage location and word frequency histogram of a sharded vocabulary.

    Attributes:
        counts: the distinct word frequencies, descending. Fewer than sqrt(2n) for n tokens.
        words: the number of words with each frequency.
    """

    folder: str
    shards: int
    counts: np.ndarray
    words: np.ndarray

    @property
    def size(self) -> int:
        """The number of distinct training tokens."""
        return int(self.words.sum())

    @property
    def tokens(self) -> int:
        """The total number of training tokens."""
        return int(self.counts @ self.words)

    def count_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the frequency of each word id in the training texts."""
        return np.append(0, self.counts)[
            np.searchsorted(lengths_to_offsets(self.words), ids)
        ]


@dataclass(frozen=True)
class Chunks:
    """Tokenized texts in scratch space, with one file per ``chunk`` in the listing."""

    listing: MaterializedResult
    folder: OwnFolder

    def map(
        self,
        func: Callable[[int, dict], Batches],
        schema: str,
        predicate: Column | None = None,
    ) -> DataFrame:
        """Call ``func(chunk, arrays)`` for each chunk, optionally filtered by `predicate`."""
        root = self.folder.absolute_path()

        def process_partition(batches: Batches) -> Batches:
            for batch in batches:
                for chunk in batch["chunk"].to_pylist():
                    yield from func(chunk, mmap_arrays(f"{root}/{chunk}"))

        selected_df = (
            self.listing.rows
            if predicate is None
            else self.listing.rows.where(predicate)
        )
        return selected_df.repartition(self.tasks).mapInArrow(process_partition, schema)

    @property
    def tasks(self) -> int:
        """The number of tasks used to process the chunks."""
        return max(
            min(self.listing.count, settings.shuffle_partitions(self.folder.spark)), 1
        )


def tokenize_into_chunks(docs: DataFrame, is_training: Column) -> Chunks:
    """Lowercase A-Z, split texts on ASCII whitespace, and append an end-of-text marker to each."""
    folder = _create_scratch_folder(docs, "words")
    root = folder.absolute_path()

    def write_chunks(batches: Batches) -> Batches:
        for batch_index, batch in enumerate(slice_text_batches(batches, _CHUNK_BYTES)):
            # File names are unique per task attempt. Only a successful attempt's files are listed.
            chunk = TaskContext.get().taskAttemptId() << 24 | batch_index
            words = split_words(pc.ascii_lower(batch["text"]))
            word_hashes = (hash_words(words.vocabulary) >> 1).view(np.int64)
            hashes, codes = np.unique(
                np.append(word_hashes, _END_HASH), return_inverse=True
            )
            codes = np.insert(codes[words.codes], words.offsets[1:], 0)
            train_mask = batch["training"].to_numpy(zero_copy_only=False)
            counts = np.bincount(
                codes[np.repeat(train_mask, words.lengths + 1)], minlength=len(hashes)
            )
            save_arrays(
                f"{root}/{chunk}",
                doc_ids=batch["doc_id"].fill_null(0).to_numpy(),
                lacks_id=np.asarray(batch["doc_id"].is_null(), np.uint8),
                training=train_mask.view(np.uint8),
                lengths=words.lengths + 1,
                hashes=hashes,
                counts=encode_varints(counts)[0],
                codes=encode_varints(codes)[0],
            )
            yield pa.record_batch(
                {"chunk": [chunk], "words": [np.count_nonzero(counts)]}
            )

    texts_df = select_ids_and_texts(
        docs, nvl(is_training, lit(False)).alias("training")
    )
    listing_df = texts_df.mapInArrow(write_chunks, "chunk bigint, words bigint")
    return Chunks(
        materialize_step(listing_df, words=nvl(F.sum("words"), lit(0))), folder
    )


def build_vocabulary(chunks: Chunks, folder: str, entries_per_shard: int) -> Vocabulary:
    """Count the training words, assign their ids, and write one file per shard to `folder`."""
    num_shards = chunks.listing.figures["words"] // entries_per_shard + 1

    def emit_counts(chunk: int, arrays: dict) -> Batches:
        word_counts = np.stack(
            [arrays["hashes"], decode_varints(arrays["counts"])], axis=1
        )
        word_counts = word_counts[word_counts[:, 1] > 0]
        yield pack_messages(
            chunk, _assign_word_shards(word_counts[:, 0], num_shards), word_counts
        )

    def aggregate_counts(shard: int, batches: Batches) -> Batches:
        hashes, totals = _merge_word_counts(
            gather_counts(batches, 2, _merge_word_counts, entries_per_shard)
        ).T
        frequencies, num_words = np.unique(totals, return_counts=True)
        grouped_hashes = to_binary_column(
            hashes[np.argsort(totals, kind="stable")], lengths_to_offsets(num_words)
        )
        columns = [
            np.full(len(num_words), shard),
            frequencies,
            num_words,
            grouped_hashes,
        ]
        yield pa.record_batch(columns, ["shard", "count", "words", "hashes"])

    frequency_groups = materialize_step(
        stream_groups(
            chunks.map(emit_counts, MESSAGE_SCHEMA),
            ["shard"],
            aggregate_counts,
            "shard bigint, count bigint, words bigint, hashes binary",
        )
    )
    histogram = sorted(
        frequency_groups.rows.groupBy("count").sum("words").collect(), reverse=True
    )
    vocabulary = Vocabulary(
        folder, num_shards, *np.array(histogram, np.int64).reshape(-1, 2).T
    )
    _assign_word_ids(frequency_groups.rows, vocabulary)
    frequency_groups.folder.remove()
    return vocabulary


def _merge_word_counts(counted: np.ndarray) -> np.ndarray:
    hashes, inverse = np.unique(counted[:, 0], return_inverse=True)
    return np.stack(
        [hashes, np.bincount(inverse, counted[:, 1]).astype(np.int64)], axis=1
    )


def _assign_word_ids(groups_df: DataFrame, vocabulary: Vocabulary) -> None:
    """Write each shard's hash-to-id mapping. Words with equal counts get ids in shard order."""
    offset = F.sum("words").over(Window.partitionBy("count").orderBy("shard")) - col(
        "words"
    )
    offsets_df = groups_df.select("shard", "count", offset.alias("earlier"))
    joined_df = groups_df.join(offsets_df, ["shard", "count"])
    all_shards_df = groups_df.sparkSession.range(
        vocabulary.shards, numPartitions=1
    ).toDF("shard")
    shard_rows_df = joined_df.unionByName(all_shards_df, allowMissingColumns=True)

    def write_shard(shard: int, batches: Batches) -> Batches:
        batch = pa.concat_batches(list(batches)).drop_null()
        ranks = np.searchsorted(-vocabulary.counts, -batch["count"].to_numpy())
        start_ids = (
            1
            + lengths_to_offsets(vocabulary.words)[ranks]
            + batch["earlier"].to_numpy()
        )
        hashes = np.frombuffer(column_to_bytes(batch["hashes"])[0].tobytes(), np.int64)
        order = np.argsort(hashes)
        ids = concat_ranges(start_ids, batch["words"].to_numpy())
        save_arrays(
            _shard_path(vocabulary, shard), hashes=hashes[order], ids=ids[order]
        )
        yield pa.record_batch({"shard": [shard]})

    materialize_step(
        stream_groups(shard_rows_df, ["shard"], write_shard, "shard bigint")
    ).folder.remove()


def encode_chunks(chunks: Chunks, vocabulary: Vocabulary) -> Chunks:
    """Rewrite the chunks with their tokens as vocabulary ``ids``, and delete the originals."""
    folder = _create_scratch_folder(chunks.listing.rows, "ids")
    source = chunks.folder.absolute_path()
    target = folder.absolute_path()

    def request_ids(chunk: int, arrays: dict) -> Batches:
        hashes = arrays["hashes"]
        yield pack_messages(
            chunk, _assign_word_shards(hashes, vocabulary.shards), hashes
        )

    def lookup_ids(shard: int, batches: Batches) -> Batches:
        shard_arrays = mmap_arrays(_shard_path(vocabulary, shard))
        hashes = np.append(shard_arrays["hashes"], -1)
        ids = np.append(shard_arrays["ids"], UNKNOWN)
        for requests in batches:
            keys, offsets = unpack_messages(requests)
            indices = np.searchsorted(shard_arrays["hashes"], keys[:, 0])
            word_ids = np.where(hashes[indices] == keys[:, 0], ids[indices], UNKNOWN)
            content, starts = encode_varints(word_ids)
            yield address(
                shard, requests["chunk"], to_binary_column(content, starts[offsets])
            )

    def rewrite_chunk(chunk: int, responses: Batches) -> Batches:
        arrays = mmap_arrays(f"{source}/{chunk}")
        ids = decode_varints(concat_payloads(responses))[
            decode_varints(arrays.pop("codes"))
        ]
        del arrays["hashes"], arrays["counts"]
        save_arrays(f"{target}/{chunk}", **arrays, ids=encode_varints(ids)[0])
        yield pa.record_batch({"chunk": [chunk]})

    responses_df = stream_groups(
        chunks.map(request_ids, MESSAGE_SCHEMA), ["shard"], lookup_ids, MESSAGE_SCHEMA
    )
    encoded_df = stream_groups(
        responses_df, ["chunk"], rewrite_chunk, "chunk bigint", ["shard"], chunks.tasks
    )
    materialize_step(encoded_df).folder.remove()
    chunks.folder.remove()
    return replace(chunks, folder=folder)


def _assign_word_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return assign_shards(hashes.astype(np.uint64) << 1, num_shards)


def _shard_path(vocabulary: Vocabulary, shard: int) -> str:
    return f"{vocabulary.folder}/vocabulary-{shard}.arrow"


def _create_scratch_folder(df: DataFrame, label: str) -> OwnFolder:
    folder = scratch_folder(df.sparkSession, label)
    folder.create()
    return folder
