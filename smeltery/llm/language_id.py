"""Word-level language identification that can detect mixed-language text.

A conditional random field (CRF) labels each word using its affixes, its character n-grams and its
entry in a lexicon of frequent words. Learned transitions favour the same language for adjacent
words. Only document-level labels are available, so training sequences are built by shuffling and
concatenating spans of words from the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    substring,
)

from smeltery.llm import crf
from smeltery.llm.arrays import (
    SLICE_BYTES,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    offsets_to_row_indices,
    take_rows,
    slice_text_batches,
)
from smeltery.llm.corpus import (
    select_ids_and_texts,
    lot,
    materialize_step,
    join_doc_results,
)
from smeltery.llm.words import Words, find_words

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_NUM_HASHED_FEATURES = 1 << 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_LEXICON_MIN_COUNT = 3
_EXCERPT_CHARACTERS = 400
_MEAN_RUN_WORDS = 16
_TRAINING_CHAIN_WORDS = 64
_TRAINING_STEPS_PER_LANGUAGE = 30
# Texts are split into consecutive CRF chains of this many words, which a task labels in lockstep.
_CHAIN_WORDS = 512


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted language identification model.

    Attributes:
        languages: the language labels, in alphabetical order.
        lexicon: the frequent words, each of which has a dedicated feature.
        weights: the weight of each feature for each language.
        transitions: the transition score for each ordered pair of languages.
    """

    languages: tuple[str, ...]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    def slices(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slice batches, more finely for more languages, as each word has a score per language."""
        return slice_text_batches(batches, 4 * SLICE_BYTES // (4 + len(self.languages)))

    def posteriors(self, words: Words) -> np.ndarray:
        """Return the probability of each language for each word, given its context."""
        scores = _extract_features(words.vocabulary, self.lexicon).scores(self.weights)
        num_chains = -(-words.lengths // _CHAIN_WORDS)
        starts = np.repeat(
            words.offsets[:-1], num_chains
        ) + _CHAIN_WORDS * concat_ranges(0 * num_chains, num_chains)
        emissions = np.take(crf.compute_potentials(scores), words.codes, axis=0)
        offsets = np.append(starts, len(words.codes))
        return crf.forward_backward(emissions, offsets, self.transitions)[0]


def fit_language_tagger(
    docs: DataFrame, sample_size: int = 8000, seed: int = 0
) -> LanguageTagger:
    """Fit a tagger on the ``text`` and ``lang`` columns, ignoring rows where either is missing.

    Training uses at most `sample_size` excerpts of 400 characters, sampled at random positions and
    roughly balanced across languages. With no training data, the model's only language is ``und``.
    """
    sample = _sample_excerpts(docs, sample_size, seed)
    words = _tokenize(pa.array([excerpt for _, excerpt in sample], pa.string()))
    if not len(words.codes):
        zero_weights = np.zeros((_NUM_HASHED_FEATURES + 1, 1), np.float32)
        return LanguageTagger(
            (UNDETERMINED,), words.vocabulary[:0], zero_weights, np.zeros((1, 1))
        )
    excerpt_languages = np.array([language for language, _ in sample], object)[
        words.lengths > 0
    ]
    languages, language_ids = np.unique(excerpt_languages, return_inverse=True)
    labels = np.repeat(language_ids, words.lengths[words.lengths > 0])
    word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
    lexicon = words.vocabulary.filter(word_counts >= _LEXICON_MIN_COUNT)

    rng = np.random.default_rng(seed)
    split_points = np.flatnonzero(rng.random(len(labels)) < 1 / _MEAN_RUN_WORDS)
    span_offsets = np.union1d(split_points, words.offsets)
    shuffled_indices, _ = take_rows(
        np.arange(len(labels)), span_offsets, rng.permutation(len(span_offsets) - 1)
    )
    weights, transitions = crf.fit(
        _extract_features(words.vocabulary, lexicon),
        words.codes[shuffled_indices],
        labels[shuffled_indices],
        offsets=np.append(
            np.arange(0, len(labels), _TRAINING_CHAIN_WORDS), len(labels)
        ),
        shape=(_NUM_HASHED_FEATURES + 1 + len(lexicon), len(languages)),
        steps=_TRAINING_STEPS_PER_LANGUAGE * len(languages),
        random=rng,
    )
    return LanguageTagger(tuple(languages), lexicon, weights, transitions)


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return each row's ``doc_id``, dominant language ``lang_pred``, ``score`` and ``n_words``.

    ``score`` is the dominant language's expected share of all words in the text. Null texts and
    texts without letters get ``und`` with score 0, and ties are broken alphabetically. Each row is
    classified independently from its text alone, regardless of its id.
    """

    def identify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*tagger.languages, UNDETERMINED])
        for batch in tagger.slices(batches):
            words = _tokenize(batch["text"])
            totals = reduce_rows(np.add, tagger.posteriors(words), words.offsets)
            label_ids = np.where(
                words.lengths > 0, totals.argmax(axis=1), len(tagger.languages)
            )
            share = np.minimum(totals.max(axis=1) / np.maximum(words.lengths, 1), 1)
            yield pa.record_batch(
                [batch["doc_id"], labels.take(label_ids), share, words.lengths],
                ["doc_id", "lang_pred", "score", "n_words"],
            )

    schema = "doc_id bigint, lang_pred string, score double, n_words bigint"
    return select_ids_and_texts(docs).mapInArrow(identify_partition, schema)


def label_words(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return one row per lower-cased ``word``, with ``position``, ``lang`` and ``probability``."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tagger.slices(batches):
            words = _tokenize(batch["text"])
            posteriors = tagger.posteriors(words)
            row_indices = offsets_to_row_indices(words.offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "position": np.arange(len(row_indices))
                    - words.offsets[row_indices],
                    "word": words.vocabulary.take(words.codes),
                    "lang": pa.array(tagger.languages).take(posteriors.argmax(axis=1)),
                    "probability": posteriors.max(axis=1),
                }
            )

    schema = (
        "doc_id bigint, position bigint, word string, lang string, probability double"
    )
    return select_ids_and_texts(docs).mapInArrow(label_partition, schema)


def filter_by_language_share(
    docs: DataFrame, tagger: LanguageTagger, min_share: float = 0.6
) -> DataFrame:
    """Keep documents whose dominant language has a share of at least `min_share`.

    All columns are preserved. Null texts and texts without letters are dropped. Rows that share an
    id are all dropped if any of them fails, and rows with a null id are always kept.
    """
    predictions = identify_languages(docs, tagger)
    failed = predictions.where((col("score") < min_share) | (col("n_words") == 0))
    rejected = materialize_step(
        failed.select("doc_id", lit(True).alias("rejected")).distinct()
    )
    return join_doc_results(docs, rejected).where(isnull("rejected")).select("row.*")


def _sample_excerpts(docs: DataFrame, size: int, seed: int) -> list[tuple[str, str]]:
    labelled = select_ids_and_texts(docs, col("lang").cast("string")).where(
        isnotnull("lang")
    )
    language_counts = (
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not language_counts:
        return []
    count_by_language = create_map(
        *[lit(value) for row in language_counts for value in row]
    )
    # A document's expected rank in a random ordering of the documents in its language.
    rank = lot(lit(seed), "doc_id") * count_by_language[col("lang")]
    max_offset = greatest(length("text") - _EXCERPT_CHARACTERS, lit(0))
    start = (lot(lit(seed), "text") * max_offset).cast("int") + 1
    excerpts = labelled.where(rank < size / len(language_counts)).select(
        rank.alias("rank"),
        "lang",
        substring("text", start, _EXCERPT_CHARACTERS).alias("excerpt"),
    )
    return [
        row[1:]
        for row in excerpts.orderBy("rank", "lang", "excerpt").limit(size).collect()
    ]


def _tokenize(texts: pa.Array) -> Words:
    return find_words(pc.utf8_lower(texts))


def _extract_features(vocabulary: pa.Array, lexicon: pa.Array) -> crf.Features:
    """Return each word's hashed n-gram and affix features, plus its lexicon feature."""
    lengths = pc.utf8_length(vocabulary).to_numpy() + 1
    starts = lengths_to_offsets(lengths)
    padded_text = (
        " ".join(vocabulary.to_numpy(zero_copy_only=False)) + " " * _MAX_AFFIX_LENGTH
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    ngrams = []
    affixes = []
    hashes = np.zeros(starts[-1], np.uint64)
    for size in range(1, _MAX_AFFIX_LENGTH + 1):
        # An n-gram that would extend past its word's trailing space keeps the (n-1)-gram's hash.
        in_bounds = np.repeat(starts[1:], lengths) - np.arange(starts[-1]) >= size
        hashes = np.where(
            in_bounds,
            combine_hashes(hashes, code_points[size - 1 : size - 1 + starts[-1]]),
            hashes,
        )
        ngrams.append(hashes)
        suffix_starts = np.maximum(starts[1:] - 1 - size, starts[:-1])
        affixes += [
            combine_hashes(hashes[starts[:-1]], size),
            combine_hashes(hashes[suffix_starts], _MAX_AFFIX_LENGTH + size),
        ]

    def to_feature_ids(columns: list[np.ndarray]) -> list[np.ndarray]:
        return [
            (column % np.uint64(_NUM_HASHED_FEATURES)).astype(np.int32)
            for column in columns
        ]

    lexicon_ids = (
        pc.index_in(vocabulary, lexicon).fill_null(-1).to_numpy()
        + _NUM_HASHED_FEATURES
        + 1
    )
    word_features = np.stack([*to_feature_ids(affixes), lexicon_ids], axis=1)
    char_features = np.stack(to_feature_ids(ngrams[:_MAX_NGRAM_LENGTH]), axis=1)
    insert_positions = np.repeat(
        starts[:-1] * _MAX_NGRAM_LENGTH, word_features.shape[1]
    )
    feature_ids = np.insert(
        char_features.ravel(), insert_positions, word_features.ravel()
    )
    return crf.Features(
        feature_ids,
        lengths_to_offsets(lengths * _MAX_NGRAM_LENGTH + word_features.shape[1]),
    )
