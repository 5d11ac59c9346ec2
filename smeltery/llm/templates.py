"""Text templating: replace numbers, names, units and pronouns with typed placeholders."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.arrays import combine_hashes, lengths_to_offsets, concat_ranges
from smeltery.llm.words import WORD_PATTERN, find_words, hash_words

LITERAL, NUMBER, UNIT, NAME, PRONOUN = range(5)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice thrice
""".split()
# Units of length, mass, volume, time, money and ratio. Their -s plurals also match.
UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint gallon
    second minute hour day week month year cent dollar euro peso rupee degree
""".split()
OTHER_UNITS = (
    "mm cm km inch inches foot feet ft mg kg oz lb lbs ml mph kph yen percent".split()
)
# Pronouns that change when a name is substituted.
PRONOUNS = "he she they him her them his hers their".split()
# Words that often start an English sentence and are not names even when capitalised.
SENTENCE_STARTERS = """
    a after all an and as at before but by calculate compute each every find for from given how if
    in is it last let now of on so suppose that the then there these this to we what when where
    which while who why with you
""".split()

_TOKEN_PATTERN = rf"{WORD_PATTERN}|\p{{N}}+(?:[.,/:]\p{{N}}+)*"
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SymbolSequence:
    """A batch of texts represented as one sequence of literal or templated symbols.

    Attributes:
        symbols: the hash of each word or placeholder.
        kinds: the token kind of each symbol.
        values: the hash of each symbol's original word, negative for numbers.
        tokens: the index of each symbol's first token, followed by the total token count.
        offsets: the index of each text's first token, followed by the total token count.
        is_template: whether placeholders were substituted.
    """

    symbols: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray
    is_template: bool

    def hashes(self, width: int) -> np.ndarray:
        """Hash every sliding window of `width` symbols, including those that span texts."""
        num_windows = max(len(self.symbols) - width + 1, 0)
        hashes = self.symbols[:num_windows].copy()
        for shift in range(1, width):
            hashes *= np.uint64(_HASH_BASE)
            hashes += self.symbols[shift : shift + num_windows]
        return combine_hashes(hashes, width)

    def texts_of_length(self, width: int) -> np.ndarray:
        """Return the start position of each text with exactly `width` symbols."""
        starts = np.searchsorted(self.tokens, self.offsets)
        return starts[:-1][np.diff(starts) == width]

    def describe(
        self,
        ids: pa.Array,
        starts: np.ndarray,
        hashes: np.ndarray,
        width: int,
        min_literals: int,
    ) -> pa.RecordBatch:
        """Return the windows at `starts` within one text and with at least `min_literals` literals.

        Each row has the text's ``id``, the ``first`` and ``last`` token index in that text, and the
        placeholder values as ``slots``. Template windows without placeholders are dropped, as the
        literal sequence covers them.
        """
        positions = concat_ranges(starts, np.full(len(starts), width)).reshape(
            -1, width
        )
        first = self.tokens[starts]
        last = self.tokens[starts + width] - 1
        text_indices = np.searchsorted(self.offsets, first, "right") - 1
        kinds = self.kinds[positions]
        num_literals = (kinds == LITERAL).sum(axis=1)
        is_slot = (kinds != LITERAL) & (kinds != PRONOUN)
        slot_offsets = lengths_to_offsets(is_slot.sum(axis=1))
        windows = pa.record_batch(
            {
                "window": hashes[starts].view(np.int64),
                "id": ids.take(text_indices),
                "first": first - self.offsets[text_indices],
                "last": last - self.offsets[text_indices],
                "width": np.full(len(starts), width),
                "slots": pa.ListArray.from_arrays(
                    slot_offsets, self.values[positions[is_slot]]
                ),
            }
        )
        is_eligible = (num_literals >= min_literals) & (
            (num_literals < width) == self.is_template
        )
        return windows.filter(is_eligible & (last < self.offsets[text_indices + 1]))


def iter_symbol_sequences(texts: pa.Array) -> Iterator[SymbolSequence]:
    """Yield the literal sequence, then the templated one. Both ignore whitespace and punctuation.

    Names are detected by capitalisation, so only the template is case-sensitive. Each run of
    consecutive names or consecutive numbers collapses into one placeholder.
    """
    words = find_words(texts, _TOKEN_PATTERN)
    lowered = pc.utf8_lower(words.vocabulary)
    vocab_kinds = classify_tokens(words.vocabulary)
    hashes = hash_words(pc.replace_substring(lowered, "ß", "ss"))
    hashes_63bit = (hashes >> np.uint64(1)).view(np.int64)
    values = np.where(vocab_kinds == NUMBER, ~hashes_63bit, hashes_63bit)[words.codes]
    kinds = vocab_kinds[words.codes]
    tokens = np.arange(len(words.codes) + 1)
    yield SymbolSequence(
        hashes[words.codes], np.zeros_like(kinds), values, tokens, words.offsets, False
    )

    is_start = np.ones(len(tokens), bool)
    is_start[1:-1] = (kinds[1:] != kinds[:-1]) | (
        (kinds[1:] != NAME) & (kinds[1:] != NUMBER)
    )
    is_start[words.offsets] = True
    tokens = np.flatnonzero(is_start)
    starts = tokens[:-1]
    symbols = np.where(vocab_kinds == LITERAL, hashes, combine_hashes(vocab_kinds, 1))[
        words.codes
    ]
    yield SymbolSequence(
        symbols[starts], kinds[starts], values[starts], tokens, words.offsets, True
    )


def classify_tokens(words: pa.Array) -> np.ndarray:
    """Classify each token as a literal, number, unit, name or pronoun."""
    lowered = pc.utf8_lower(words)

    def to_mask(condition: pa.Array) -> np.ndarray:
        return condition.to_numpy(zero_copy_only=False)

    words_by_kind = {
        NUMBER: NUMBER_WORDS,
        UNIT: [*UNITS, *(f"{unit}s" for unit in UNITS), *OTHER_UNITS],
        PRONOUN: PRONOUNS,
        LITERAL: SENTENCE_STARTERS,
    }
    kind_by_word = {
        word: kind for kind, members in words_by_kind.items() for word in members
    }
    indices = pc.index_in(lowered, pa.array(kind_by_word)).fill_null(-1).to_numpy()
    conditions = [
        indices >= 0,
        to_mask(pc.match_substring_regex(words, r"^\pN")),
        to_mask(pc.and_not(pc.not_equal(words, lowered), pc.utf8_is_upper(words))),
    ]
    kinds = [np.array(list(kind_by_word.values()))[indices], NUMBER, NAME]
    return np.select(conditions, kinds, LITERAL).astype(np.uint8)
