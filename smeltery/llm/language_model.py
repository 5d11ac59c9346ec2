"""Score texts with an unpruned trigram language model trained on an entire corpus.

The model grows with the corpus and does not fit on one machine, so it is never broadcast. It is
sharded into tries by the hash of each trigram's first two words, which spreads even the most
frequent word across all shards. Training shuffles each chunk's trigram counts to the shards.
Scoring shuffles each chunk's trigrams to the shards, where a task memory-maps one shard and returns
three bytes per token:

    p(w | u v) = trigram(u v w) + backoff(u v) * (bigram(v w) + backoff(v) * p(w))

with p(w) = (count + 1) / (tokens + words + 1), which reserves probability mass for unknown words.
The end-of-text marker counts as a token and also serves as the context of a text's first word.
"""

import json
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from smeltery.llm.arrays import (
    to_binary_column,
    combine_hashes,
    lengths_to_offsets,
    reduce_rows,
    find_run_offsets,
)
from smeltery.llm.corpus import materialize_step
from smeltery.llm.files import mmap_arrays, create_output_folder, save_arrays
from smeltery.llm.groups import Batches, stream_groups
from smeltery.llm.messages import (
    MESSAGE_SCHEMA,
    address,
    decode_varints,
    gather_counts,
    rebatch_by_size,
    concat_payloads,
    pack_messages,
    assign_shards,
    unpack_messages,
)
from smeltery.llm.ngram_trie import CERTAIN, PROBABILITIES, Trie, quantise, write_trie
from smeltery.llm.vocabulary import (
    UNKNOWN,
    Chunks,
    Vocabulary,
    build_vocabulary,
    tokenize_into_chunks,
    encode_chunks,
)
from smeltery.sources.folders import Folder

SHARD_TOKENS = 600_000
DISCOUNTS = (0.75, 0.9)
"""Absolute discounts for bigram and trigram counts. The freed mass goes to the next lower order."""

_METADATA_FILE = "model.json"
# Texts are scored in this many waves, so that only one wave's shuffle files exist at a time.
_TASK_WAVES = 2
_REQUEST_BATCH_BYTES = 1 << 18
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_TAGGED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, of_words boolean"


@dataclass(frozen=True)
class TrigramModel:
    """A saved model: a vocabulary, plus `shards` tries stored in the vocabulary's folder."""

    vocabulary: Vocabulary
    shards: int

    def file(self, kind: str, shard: int) -> str:
        """Return the path of a shard's ``trie`` file or its per-word ``backoff`` file."""
        return f"{self.vocabulary.folder}/{kind}-{shard}.arrow"


def train_model(
    docs: DataFrame, path: str, shard_tokens: int = SHARD_TOKENS
) -> TrigramModel:
    """Train a model on all texts and save it to the folder `path`, which must be empty.

    `shard_tokens` bounds the load per task and does not affect scores.
    """
    model, chunks = _train(docs, lit(True), path, shard_tokens)
    chunks.folder.remove()
    return model


def load_model(spark: SparkSession, path: str) -> TrigramModel:
    """Load the model saved at `path` by this or any other session."""
    folder = Folder(spark, path)
    metadata = json.loads(folder.read_text(_METADATA_FILE))
    counts, words = (np.array(metadata[name], np.int64) for name in ("counts", "words"))
    vocabulary = Vocabulary(
        folder.absolute_path(), metadata["vocabulary_shards"], counts, words
    )
    return TrigramModel(vocabulary, metadata["shards"])


def score_texts(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` tokens and log10 probability.

    ``score`` uses the full trigram model and ``base_score`` uses unigrams only. A null text is
    treated as empty, so its only token is the end-of-text marker. Rows are counted and scored
    independently, even if their ids are null or duplicated. Texts are never truncated, and other
    columns are ignored. A model trained on no text has an empty vocabulary and scores every text 0.
    """
    return _score(
        encode_chunks(tokenize_into_chunks(docs, lit(False)), model.vocabulary), model
    )


def train_and_score(
    docs: DataFrame, is_training: Column, path: str, shard_tokens: int = SHARD_TOKENS
) -> tuple[TrigramModel, DataFrame]:
    """Combine `train_model` on the `is_training` rows and `score_texts` on all, tokenizing once."""
    model, chunks = _train(docs, is_training, path, shard_tokens)
    return model, _score(chunks, model)


def _train(
    docs: DataFrame, is_training: Column, path: str, shard_tokens: int
) -> tuple[TrigramModel, Chunks]:
    spark = docs.sparkSession
    folder = create_output_folder(spark, path)
    word_chunks = tokenize_into_chunks(docs, is_training)
    vocabulary = build_vocabulary(word_chunks, folder, shard_tokens)
    chunks = encode_chunks(word_chunks, vocabulary)
    model = TrigramModel(vocabulary, vocabulary.tokens // shard_tokens + 1)

    def count_trigrams(chunk: int, arrays: dict) -> Batches:
        training_mask = np.repeat(arrays["training"].view(bool), arrays["lengths"])
        trigrams = _build_trigrams(decode_varints(arrays["ids"]), arrays["lengths"])[
            training_mask
        ]
        counts = _merge_trigram_counts(
            np.pad(trigrams, ((0, 0), (0, 1)), constant_values=1)
        )
        yield pack_messages(
            chunk, assign_shards(_context_hashes(counts), model.shards), counts
        )

    def build_trie(shard: int, batches: Batches) -> Batches:
        counts = gather_counts(batches, 4, _merge_trigram_counts, shard_tokens)
        trie_path = model.file("trie", shard)
        context_ids, follower_counts = write_trie(
            trie_path, counts[:, :3], counts[:, 3], vocabulary.count_of, DISCOUNTS
        )
        local_ids, word_shards = np.divmod(context_ids, model.shards)
        order = np.argsort(word_shards)
        yield pack_messages(
            shard,
            word_shards[order],
            np.stack([local_ids, follower_counts], axis=1)[order],
        )

    def write_backoffs(shard: int, batches: Batches) -> Batches:
        ids = np.arange(shard, vocabulary.size + 1, model.shards)
        follower_counts = np.zeros(len(ids), np.int64)
        is_known = ids != UNKNOWN
        for batch in batches:
            np.add.at(follower_counts, *unpack_messages(batch, 2)[0].T)
        codes = np.full(len(ids), CERTAIN, np.uint8)
        codes[is_known] = quantise(
            DISCOUNTS[0]
            * follower_counts[is_known]
            / vocabulary.count_of(ids[is_known])
        )
        save_arrays(model.file("backoff", shard), codes=codes)
        yield pa.record_batch({"shard": [shard]})

    # Send an empty message to every shard so that shards with no data are still written.
    empty_messages = spark.range(model.shards, numPartitions=1).selectExpr(
        "id", "0L", "X''"
    )
    count_messages = chunks.map(count_trigrams, MESSAGE_SCHEMA).union(empty_messages)
    follower_messages = stream_groups(
        count_messages, ["shard"], build_trie, MESSAGE_SCHEMA
    ).union(empty_messages)
    materialize_step(
        stream_groups(follower_messages, ["shard"], write_backoffs, "shard bigint")
    ).folder.remove()
    _write_metadata(spark, model)
    return model, chunks


def _score(chunks: Chunks, model: TrigramModel) -> DataFrame:
    chunks_path = chunks.folder.absolute_path()

    def build_requests(chunk: int, arrays: dict) -> Batches:
        requests = _ShardRequests(arrays, model.shards)
        for is_word_lookup, shards, order, rows in (
            (False, requests.shards, requests.order, requests.trigrams),
            (
                True,
                requests.keepers,
                requests.word_order,
                requests.words // model.shards,
            ),
        ):
            messages = pack_messages(chunk, shards[order], rows[order])
            # Salt oversized requests to spread a shard skewed by a frequent bigram across several
            # tasks. This works because any task can memory-map any shard.
            sizes = pc.binary_length(messages["payload"]).to_numpy()
            salt = np.where(sizes > 3 * sizes.sum() / model.shards + 1024, chunk, -1)
            yield _tag_messages(messages, is_word_lookup).append_column(
                "salt", pa.array(salt)
            )

    def serve_requests(shard: int, _salt: int, batches: Batches) -> Batches:
        trie = Trie(model.file("trie", shard))
        backoffs = mmap_arrays(model.file("backoff", shard))
        for batch in rebatch_by_size(batches, _REQUEST_BATCH_BYTES):
            for is_word_lookup, width in ((False, 3), (True, 1)):
                requests = batch.filter(pc.equal(batch["of_words"], is_word_lookup))
                keys, offsets = unpack_messages(requests, width)
                codes = (
                    backoffs["codes"][keys] if is_word_lookup else trie.look_up(keys)
                )
                payloads = to_binary_column(codes.ravel(), offsets * width)
                yield _tag_messages(
                    address(shard, requests["chunk"], payloads), is_word_lookup
                )

    def score_chunk(chunk: int, responses: Batches) -> Batches:
        yield _sum_log_probabilities(
            mmap_arrays(f"{chunks_path}/{chunk}"), concat_payloads(responses), model
        )

    def score_wave(wave: int) -> DataFrame:
        in_wave = pmod(xxhash64("chunk"), lit(num_waves)) == wave
        requests = chunks.map(
            build_requests, f"{_TAGGED_MESSAGE_SCHEMA}, salt bigint", in_wave
        )
        responses = stream_groups(
            requests, ["shard", "salt"], serve_requests, _TAGGED_MESSAGE_SCHEMA
        )
        scores = stream_groups(
            responses, ["chunk"], score_chunk, _SCORE_SCHEMA, ["of_words", "shard"]
        )
        return materialize_step(scores).rows

    num_waves = min(_TASK_WAVES, model.shards)
    scores = reduce(lambda acc, df: acc.union(df), map(score_wave, range(num_waves)))
    chunks.folder.remove()
    return scores


class _ShardRequests:
    """A chunk's shard lookups and their order, recomputed later to match up the responses."""

    def __init__(self, arrays: dict, shards: int) -> None:
        ids = decode_varints(arrays["ids"])
        self.trigrams = _build_trigrams(ids, arrays["lengths"])
        self.shards = assign_shards(_context_hashes(self.trigrams), shards)
        self.order = np.argsort(self.shards, kind="stable")
        encoded = pa.array(ids).dictionary_encode()
        self.words = encoded.dictionary.to_numpy()
        self.codes = encoded.indices.to_numpy()
        self.keepers = (self.words % shards).astype(self.shards.dtype)
        self.word_order = np.argsort(self.keepers, kind="stable")


def _sum_log_probabilities(
    arrays: dict, responses: np.ndarray, model: TrigramModel
) -> pa.RecordBatch:
    """Score a chunk's texts from `responses`: its trigram codes followed by its word codes."""
    requests = _ShardRequests(arrays, model.shards)
    vocabulary = model.vocabulary
    offsets = lengths_to_offsets(arrays["lengths"])
    num_trigram_codes = requests.trigrams.size
    codes = np.empty(requests.trigrams.shape, np.uint8)
    codes[requests.order] = responses[:num_trigram_codes].reshape(-1, 3)
    word_codes = np.empty(len(requests.words), np.uint8)
    word_codes[requests.word_order] = responses[num_trigram_codes:]

    counts = vocabulary.count_of(requests.words)
    unigram = (counts + 1) / (vocabulary.tokens + vocabulary.size + 1)
    backoff = PROBABILITIES[word_codes][np.roll(requests.codes, 1)]
    bigram = PROBABILITIES[codes[:, 0]] + backoff * unigram[requests.codes]
    # A token's trigram codes come from the previous token's lookup. A text's first token has none.
    prev_codes = np.roll(codes, 1, axis=0)
    trigram = PROBABILITIES[prev_codes[:, 2]] + PROBABILITIES[prev_codes[:, 1]] * bigram
    trigram[offsets[:-1]] = bigram[offsets[:-1]]
    return pa.record_batch(
        {
            "doc_id": pa.array(arrays["doc_ids"], mask=arrays["lacks_id"].view(bool)),
            "n_tokens": arrays["lengths"],
            "n_known": np.diff(
                lengths_to_offsets((counts > 0)[requests.codes])[offsets]
            ),
            "base_score": reduce_rows(
                np.add, np.log10(unigram)[requests.codes], offsets
            ),
            "score": reduce_rows(np.add, np.log10(np.minimum(trigram, 1)), offsets),
        }
    )


def _build_trigrams(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return (previous, current, next) per token. An end-of-text marker is followed by another."""
    trigrams = np.stack([np.roll(ids, 1), ids, np.roll(ids, -1)], axis=1)
    trigrams[np.cumsum(lengths) - 1, 2] = ids[-1]
    return trigrams


def _context_hashes(trigrams: np.ndarray) -> np.ndarray:
    return combine_hashes(trigrams[:, 0], trigrams[:, 1])


def _merge_trigram_counts(counted: np.ndarray) -> np.ndarray:
    """Sum the counts of (u, v, w, count) rows by trigram, returning rows sorted by shard."""
    sort_keys = _context_hashes(counted) >> 32 << 32 | counted[:, 2].astype(np.uint32)
    counted = np.take(counted, np.argsort(sort_keys), axis=0)
    run_offsets = find_run_offsets(*counted.T[:3])
    merged = np.take(counted, run_offsets[:-1], axis=0)
    merged[:, 3] = np.diff(lengths_to_offsets(counted[:, 3])[run_offsets])
    return merged


def _tag_messages(messages: pa.RecordBatch, is_word_lookup: bool) -> pa.RecordBatch:
    return messages.append_column("of_words", pa.repeat(is_word_lookup, len(messages)))


def _write_metadata(spark: SparkSession, model: TrigramModel) -> None:
    vocabulary = model.vocabulary
    metadata = {
        "shards": model.shards,
        "vocabulary_shards": vocabulary.shards,
        "counts": vocabulary.counts.tolist(),
        "words": vocabulary.words.tolist(),
    }
    Folder(spark, vocabulary.folder).write_text(_METADATA_FILE, json.dumps(metadata))
