"""Dense text features for toxicity classification."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.arrays import (
    column_to_bytes,
    combine_hashes,
    lengths_to_offsets,
    reduce_rows,
)
from smeltery.llm.words import UNSPACED_SCRIPTS, Words, find_words, hash_words

# Common English insults, matched even without labelled data.
INSULTS = """
    asshole bastard bitch clown creep disgusting dumb fool garbage idiot imbecile jerk loser moron
    pathetic scum stupid trash ugly useless worthless
""".split()
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = """
    you your yours yourself u ur toi tu vous votre dein deine dich dir euch tú usted ustedes
""".split()
# Maps leetspeak digits and symbols to letters, and strips separators.
LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi", "._-")

# Minimum weight of a learned term in each lexicon tier.
LEXICON_TIERS = {"weak": 0.55, "moderate": 0.75, "strong": 0.9}
FEATURE_NAMES = (
    *(
        f"{name}_{metric}"
        for name in (*LEXICON_TIERS, "insult")
        for metric in ("count", "density")
    ),
    "strongest_term",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_abuse_count",
    "log_words",
)

_STEM_LENGTHS = range(3, 9)
_ALPHANUMERIC = rf"(?:(?![{UNSPACED_SCRIPTS}])[\p{{L}}\p{{M}}\p{{N}}])+"
_TOKEN_PATTERN = rf"(?:\p{{L}}[._-]){{2,}}\p{{L}}\b|[$@]?{_ALPHANUMERIC}(?:[@$*!]+{_ALPHANUMERIC})*|\p{{L}}"
_OBFUSCATION_PATTERN = r"\pL[013457@$*!._-]+\pL|^[013457@$]\pL{3}"
_IS_PUNCTUATION = np.array(
    [32 < code < 127 and not chr(code).isalnum() for code in range(256)]
)


@dataclass(frozen=True)
class Lexicon:
    """Hashed words and stems, each weighted by the probability that it indicates toxicity."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        """Return the maximum weight in each row of `terms`, or 0 if none is in the lexicon."""
        indices = (
            pc.index_in(terms.ravel(), pa.array(self.terms)).fill_null(-1).to_numpy()
        )
        return np.append(self.weights, 0)[indices].reshape(terms.shape).max(axis=1)


def tokenize_and_normalize(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Return the tokenized texts and their lowercased, deobfuscated vocabulary.

    ``1d10t``, ``i.d.i.o.t`` and ``idiooot`` all become ``idiot``.
    """
    words = find_words(texts, _TOKEN_PATTERN)
    lowered = pc.utf8_lower(words.vocabulary)
    content, offsets = column_to_bytes(lowered)
    repeat_starts = np.flatnonzero(
        (content[2:] == content[1:-1]) & (content[2:] == content[:-2])
    )
    needs_cleanup = ~pc.utf8_is_alpha(lowered).to_numpy(zero_copy_only=False)
    needs_cleanup[np.searchsorted(offsets, repeat_starts, "right") - 1] = True
    normalized = [
        re.sub(r"(.)\1{2,}", r"\1", word.translate(LEETSPEAK_TRANSLATION))
        for word in lowered.filter(needs_cleanup).to_pylist()
    ]
    return words, pc.replace_with_mask(
        lowered, needs_cleanup, pa.array(normalized, lowered.type)
    )


def hash_terms(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word and its stems (fixed-length prefixes), so that inflections share terms."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    word_hashes = hash_words(vocabulary)
    joined = column_to_bytes(vocabulary)[0].tobytes().decode() + " " * _STEM_LENGTHS[-1]
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    starts = lengths_to_offsets(lengths)[:-1]
    terms = [word_hashes]
    stem_hashes = np.zeros(len(lengths), np.uint64)
    for stem_length in range(1, _STEM_LENGTHS.stop):
        stem_hashes = combine_hashes(stem_hashes, code_points[starts + stem_length - 1])
        if stem_length in _STEM_LENGTHS:
            terms.append(np.where(lengths >= stem_length, stem_hashes, word_hashes))
    return np.stack(terms, axis=1).view(np.int64)


def extract_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one feature row per text, in `FEATURE_NAMES` order. Empty texts get all zeros."""
    words, normalized = tokenize_and_normalize(texts)
    n_words = np.maximum(words.lengths, 1)

    def find_matches(mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(mask)[words.codes])

    def count_matches(mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(find_matches(mask), words.offsets))

    weights = lexicon.weigh(hash_terms(normalized))
    lexicon_masks = {
        name: weights >= threshold for name, threshold in LEXICON_TIERS.items()
    }
    insults = pa.array([word + suffix for word in INSULTS for suffix in ("", "s")])
    lexicon_masks["insult"] = np.asarray(pc.is_in(normalized, insults))
    is_abusive = lexicon_masks["moderate"] | lexicon_masks["insult"]
    is_second_person = pc.is_in(normalized, pa.array(SECOND_PERSON))
    is_obfuscated = np.asarray(
        pc.match_substring_regex(words.vocabulary, _OBFUSCATION_PATTERN)
    )
    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.vocabulary), pc.greater(pc.utf8_length(normalized), 1)
    )
    content, byte_offsets = column_to_bytes(texts)
    punctuation_counts = np.diff(
        np.searchsorted(np.flatnonzero(_IS_PUNCTUATION[content]), byte_offsets)
    )

    features = {
        f"{name}_count": count_matches(mask) for name, mask in lexicon_masks.items()
    }
    features |= {
        f"{name}_density": features[f"{name}_count"] / n_words for name in lexicon_masks
    }
    features |= {
        "strongest_term": reduce_rows(np.maximum, weights[words.codes], words.offsets),
        "second_person_density": count_matches(is_second_person) / n_words,
        "second_person_proximity": _proximity(
            find_matches(is_abusive), find_matches(is_second_person), words.offsets
        ),
        "capitals_rate": count_matches(is_all_caps) / n_words,
        "punctuation_rate": punctuation_counts / np.maximum(np.diff(byte_offsets), 1),
        "exclamation_rate": pc.count_substring(texts, "!").to_numpy() / n_words,
        "obfuscation_rate": count_matches(is_obfuscated) / n_words,
        "obfuscated_abuse_count": count_matches(is_obfuscated & is_abusive),
        "log_words": np.log1p(words.lengths),
    }
    return np.stack([features[name] for name in FEATURE_NAMES], axis=1)


def _proximity(
    abusive_idx: np.ndarray, pronoun_idx: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's inverse minimum distance from abusive word to pronoun; 0 without both."""
    text_idx = np.searchsorted(offsets, abusive_idx, "right") - 1
    padded = np.concatenate([[-1], pronoun_idx, offsets[-1:]])
    next_idx = np.searchsorted(pronoun_idx, abusive_idx) + 1
    proximity = np.zeros(len(offsets) - 1)
    for nearest in (padded[next_idx - 1], padded[next_idx]):
        in_text = (nearest >= offsets[text_idx]) & (nearest < offsets[text_idx + 1])
        np.maximum.at(
            proximity, text_idx, in_text / np.maximum(np.abs(nearest - abusive_idx), 1)
        )
    return proximity
