"""Round-trip and reference implementation tests for the integer codecs and word tokenizers."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import elias_fano, simple8b
from smeltery.llm.arrays import slice_text_batches, rebatch_by_group
from smeltery.llm.messages import decode_varints, encode_varints
from smeltery.llm.words import WORD_PATTERN, find_words, split_words

no_deadline = settings(deadline=None)

id_runs_strategy = st.lists(
    st.tuples(st.integers(0, 32), st.sampled_from([1, 2, 7, 61, 250, 1100])), max_size=6
)
texts = st.lists(st.text("aZéß1 \t\n\x0b\x1c\xa0.,'(-я中́×", max_size=12), max_size=5)


def generate_ids(runs) -> np.ndarray:
    rng = np.random.default_rng(0)
    chunks = [rng.integers(2**bits, size=count) for bits, count in runs]
    return np.concatenate([[], *chunks]).astype(np.uint32)


def pack_words_greedily(ids: list[int]) -> list[int]:
    words = []
    for start in range(0, len(ids), simple8b.BLOCK_SIZE):
        remaining = [
            min(value, simple8b.ESCAPE)
            for value in ids[start : start + simple8b.BLOCK_SIZE]
        ]
        while remaining:
            selector, count, width = next(
                (selector, int(count), int(width))
                for selector, (count, width) in enumerate(
                    zip(simple8b.COUNTS, simple8b.WIDTHS)
                )
                if count <= len(remaining) and max(remaining[:count]) < 2 ** int(width)
            )
            slots = (
                value << slot * width for slot, value in enumerate(remaining[:count])
            )
            words.append(selector << 60 | sum(slots))
            remaining = remaining[count:]
    return words


@no_deadline
@given(id_runs_strategy, st.integers(0, 3000), st.integers(0, 3000))
def test_simple8b_packs_greedily_and_decodes_any_range(runs, start, length):
    ids = generate_ids(runs)
    packed = simple8b.pack(ids)
    assert packed.words.tolist() == pack_words_greedily(ids.tolist())
    assert packed.decode().tolist() == ids.tolist()
    assert (
        packed.decode(start, start + length).tolist()
        == ids[start : start + length].tolist()
    )


def test_simple8b_escapes_large_ids_without_extra_words():
    ids = np.array([5, 2**32 - 1, simple8b.ESCAPE], np.uint32)
    packed = simple8b.pack(ids)
    assert (len(packed.words), packed.escapes.tolist()) == (1, ids[1:].tolist())
    assert packed.decode().tolist() == ids.tolist()


@no_deadline
@given(
    st.integers(0, 62).flatmap(
        lambda bits: st.tuples(*[st.lists(st.integers(0, 2**bits))] * 2)
    )
)
def test_elias_fano_supports_random_access_and_successor_queries(lists):
    values = np.sort(np.array(lists[0], np.int64))
    targets = np.array(lists[0] + lists[1], np.int64)
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_uses_about_log_mean_gap_plus_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(2048, size=10_000))
    assert 64 * len(elias_fano.encode(values)) / len(values) < 10 + 2.1


@no_deadline
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_varints_round_trip(values):
    encoded, offsets = encode_varints(np.array(values, np.int64))
    assert np.diff(offsets).tolist() == [
        max(1, -(-value.bit_length() // 7)) for value in values
    ]
    assert decode_varints(encoded).tolist() == values


@no_deadline
@given(texts)
def test_tokenizers_match_reference_regexes(rows):
    array = pa.array(["padding", *rows], pa.string())[1:]
    for tokenizer, pattern in (
        (split_words, r"[^\x20\x09-\x0D]+"),
        (find_words, WORD_PATTERN),
    ):
        words = tokenizer(array)
        tokens = words.vocabulary.take(words.codes).to_pylist()
        actual = [tokens[start:end] for start, end in pairwise(words.offsets)]
        assert actual == [regex.findall(pattern, text) for text in rows]


def test_slicing_and_rebatching_preserve_each_row_exactly_once():
    columns = {"text": ["", "abc", "x" * 50, "", "de", "f"], "key": [1, 1, 2, 2, 2, 3]}
    batch = pa.record_batch(columns)
    slices = list(slice_text_batches([batch[:0], batch], size=4))
    assert len(slices) > 1 and pa.concat_batches(slices).equals(batch)
    groups = [
        grouped_batch["key"][start:end].to_pylist()
        for grouped_batch, offsets in rebatch_by_group(
            [batch[:3], batch[3:4], batch[4:]], ["key"]
        )
        for start, end in pairwise(offsets)
    ]
    assert groups == [[1, 1], [2, 2, 2], [3]]
