"""Tokenize batches of texts, with dictionary encoding so each distinct word is processed once."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from smeltery.llm.arrays import lengths_to_offsets, take_rows

# Scripts that are written without spaces. Each of their letters counts as a word.
UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
WORD_PATTERN = (
    rf"[^\P{{L}}{UNSPACED_SCRIPTS}](?:[^\P{{L}}{UNSPACED_SCRIPTS}]+|\p{{M}})*|\p{{L}}"
)
"""Matches a word made of letters and combining marks."""

_PUNCTUATION = ".,;:!?\"'()[]"
_LATIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ɏ]+$"


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        vocabulary: the distinct words.
        codes: the vocabulary index of every word of every text, in order.
        offsets: the start offset of each text in `codes`, followed by the final end offset.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return Words(
        encoded.dictionary,
        codes[is_word],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def find_words(texts: pa.Array, pattern: str = WORD_PATTERN) -> Words:
    """Find all matches of `pattern`, which must not have capturing groups or match whitespace.

    As a fast path, Latin words delimited by whitespace and punctuation skip the `pattern` search.
    """
    tokens = split_words(texts)
    trimmed = pc.ascii_trim(tokens.vocabulary, _PUNCTUATION)
    is_latin = pc.match_substring_regex(trimmed, _LATIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    matches = list(
        map(
            regex.compile(pattern).findall,
            tokens.vocabulary.filter(~is_latin).to_pylist(),
        )
    )
    matched_words = pa.array(chain.from_iterable(matches), trimmed.type)
    encoded = pa.concat_arrays(
        [trimmed.filter(is_latin), matched_words]
    ).dictionary_encode()
    token_offsets = lengths_to_offsets(
        np.append(np.ones(is_latin.sum(), int), np.fromiter(map(len, matches), int))
    )
    positions = (
        np.where(is_latin, np.cumsum(is_latin), is_latin.sum() + np.cumsum(~is_latin))
        - 1
    )
    codes, offsets = take_rows(
        encoded.indices.to_numpy(), token_offsets, positions[tokens.codes]
    )
    return Words(encoded.dictionary, codes, offsets[tokens.offsets])


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
