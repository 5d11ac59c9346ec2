"""Encode texts as token ids using the ``tokenizers`` library."""

import os
from functools import partial
from itertools import chain, repeat
from operator import attrgetter
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from smeltery.llm.arrays import (
    to_binary_column,
    column_to_bytes,
    lengths_to_offsets,
    split_rows_by_size,
    take_rows,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_PIECES = 400_000
_BYTES_PER_CALL = 1 << 16

# Never split by the byte-level pre-tokenizer: an optional space, then Latin or Cyrillic letters.
_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"

_OTHER, _SPACE, _LINE_FEED, _VISIBLE, _SIGN, _LETTER = range(6)
_MEMBERS = {
    _SPACE: " ",
    _LINE_FEED: "\n",
    _SIGN: digits + punctuation,
    _LETTER: ascii_letters,
}
_KINDS = bytes(
    next((kind for kind, chars in _MEMBERS.items() if chr(code) in chars), _OTHER)
    for code in range(256)
)


def load_tokenizer(path: str | None = None) -> str:
    """Read the tokenizer JSON at `path` (default: `DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``)."""
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


class TextEncoder:
    """A caching encoder equivalent to tokenizing whole texts without adding special tokens.

    Byte-level BPE never merges across word boundaries, so for those tokenizers texts are split
    into pieces at the boundaries and only uncached pieces are tokenized. Plain words are passed
    directly to the BPE model, which takes half the time.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, models.BPE):
            # The word cache outlives the model, so a reused worker would leak one cache per task.
            self._tokenizer.model._resize_cache(0)
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._is_byte_level = _is_plain_byte_level(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        if not self._is_byte_level:
            return self._encode_whole(texts)
        # Added tokens such as end markers may mix letters and punctuation, and must not be split.
        has_added_token = np.zeros(len(texts), bool)
        for token in self._added:
            has_added_token |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        if not has_added_token.any():
            return self._encode_pieces(texts)
        ids, offsets = self._encode_pieces(texts.filter(~has_added_token))
        unsplit_ids, unsplit_offsets = self._encode_whole(texts.filter(has_added_token))
        inverse_order = np.argsort(np.argsort(has_added_token, kind="stable"))
        all_offsets = np.append(offsets, offsets[-1] + unsplit_offsets[1:])
        return take_rows(np.append(ids, unsplit_ids), all_offsets, inverse_order)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ranges = split_rows_by_size(column_to_bytes(texts)[1], _BYTES_PER_CALL)
        ids = [
            enc.ids
            for start, end in ranges
            for enc in encode(texts[start:end].to_pylist())
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, offsets = column_to_bytes(words)
        utf16_bytes = np.insert(
            _bytes_to_unicode()[content], offsets[1:], ord(" ")
        ).tobytes()
        tokens = list(
            map(self._tokenizer.model.tokenize, utf16_bytes.decode("utf-16-le").split())
        )
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.uint32)
        return ids, lengths_to_offsets(list(map(len, tokens)))

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = column_to_bytes(texts)
        is_split = _find_safe_split_points(content)
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)
        pieces = to_binary_column(content, split_points).dictionary_encode()
        cache_rows = self._remember(pieces.dictionary.cast(pa.string()))[
            pieces.indices.to_numpy()
        ]
        ids, offsets = take_rows(self._ids, self._offsets, cache_rows)
        return ids, offsets[np.searchsorted(split_points, text_offsets)]

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache row for each of the distinct `pieces`, encoding any cache misses."""
        if len(self._rows) > _REMEMBERED_PIECES:
            self._forget()
        keys = pieces.cast(pa.binary()).to_numpy(zero_copy_only=False)
        cache_rows = np.fromiter(
            map(self._rows.get, keys, repeat(-1)), np.int64, len(keys)
        )
        misses = np.flatnonzero(cache_rows < 0)
        is_word = np.asarray(pc.match_substring_regex(pieces.take(misses), _WORD))
        groups = (
            (misses[is_word], self._encode_words),
            (misses[~is_word], self._encode_whole),
        )
        for indices, encode in groups:
            ids, offsets = encode(pieces.take(indices))
            cache_rows[indices] = len(self._rows) + np.arange(len(indices))
            self._rows.update(zip(keys[indices], cache_rows[indices].tolist()))
            self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
            self._ids = np.append(self._ids, ids)
        return cache_rows

    def _forget(self) -> None:
        self._rows: dict[bytes, int] = {}
        self._ids, self._offsets = np.empty(0, np.uint32), lengths_to_offsets([])


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not model.dropout
    )


def _bytes_to_unicode() -> np.ndarray:
    """Build the byte-level alphabet: visible bytes map to themselves, others to U+0100 and up."""
    is_remapped = np.array(
        [code == ord(" ") or not chr(code).isprintable() for code in range(256)]
    )
    return np.where(is_remapped, 255 + np.cumsum(is_remapped), np.arange(256)).astype(
        "<u2"
    )


def _find_safe_split_points(content: np.ndarray) -> np.ndarray:
    """Mark the byte offsets where a byte-level tokenizer starts a token in any wider context.

    These are at the start of a whitespace run, after a lone line feed, and between a letter and a
    following digit or punctuation mark. No split is made where the character class is uncertain.
    """
    kinds = np.frombuffer(bytearray(content).translate(_KINDS), np.uint8)
    accented = np.flatnonzero(content == 0xC3)
    accented = accented[~np.isin(content[accented + 1], list("×÷".encode()))]
    kinds[accented] = kinds[accented + 1] = _LETTER
    # No whitespace has a UTF-8 lead byte in this range, which covers Greek, Cyrillic and Arabic.
    two_byte_starts = np.flatnonzero((content > 0xC3) & (content < 0xE0))
    kinds[two_byte_starts] = kinds[two_byte_starts + 1] = _VISIBLE
    is_visible = kinds >= _VISIBLE
    is_space = (kinds == _SPACE) | (kinds == _LINE_FEED)
    is_split = np.zeros(len(content) + 1, bool)
    is_split[1:-1] = is_visible[:-1] & is_space[1:] | (kinds[:-1] == _LETTER) & (
        kinds[1:] == _SIGN
    )
    is_split[2:-1] |= is_visible[:-2] & (kinds[1:-1] == _LINE_FEED) & is_visible[2:]
    return is_split
