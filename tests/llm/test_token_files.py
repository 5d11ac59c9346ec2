"""Tests for token files, using full-text tokenization as the reference."""

import os
import zlib
from concurrent.futures import ProcessPoolExecutor
from itertools import accumulate, pairwise
from multiprocessing import get_context
from pathlib import Path
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from smeltery.llm import tokenizing
from smeltery.llm.corpus import read_corpus
from smeltery.llm.files import create_file
from smeltery.llm.queries import pack_tokens
from smeltery.llm.token_files import read_segments, read_token_files, write_token_files
from smeltery.llm.tokenizing import TextEncoder, load_tokenizer
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset

WHITE_SPACE = [char for char in map(chr, range(0x3001)) if char.isspace()]
TEXT_FRAGMENTS = [*"a'éàßíЀɏ×中😀1.\x00", "It", "'s", "ll", "!?", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(load_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 2000)
    tokenizer_json = load_tokenizer(Path(os.environ["TOKENIZER_DIR"], name))
    rng = Random(1)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json)
    alphabet = [*TEXT_FRAGMENTS * 3, *WHITE_SPACE, *[" "] * 20, *["\n"] * 6]
    for _ in range(8):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(600)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected


def resident_bytes_after_each_encoder(encoders: int) -> list[int]:
    tokenizer_json = load_tokenizer()
    rng = Random(1)
    rss_bytes = []
    text = " ".join("".join(rng.choices(ascii_lowercase, k=16)) for _ in range(12_000))
    for _ in range(encoders):
        TextEncoder(tokenizer_json).encode(pa.array([text]))
        pages = int(Path("/proc/self/statm").read_text().split()[1])
        rss_bytes.append(pages * os.sysconf("SC_PAGE_SIZE"))
    return rss_bytes


def test_worker_does_not_leak_memory_across_encoders():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        rss_bytes = pool.submit(resident_bytes_after_each_encoder, 14).result()
    assert rss_bytes[-1] - rss_bytes[3] < 20 << 20


def test_pack_tokens_returns_offset_length_and_checksum_per_document(
    spark, sample_dir, encode
):
    rows = sorted(
        read_corpus(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    encoded_docs = [encode(text) for _, text in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    assert to_multiset(pack_tokens(spark, sample_dir)) == to_multiset(
        (row.doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for row, offset, token_ids in zip(rows, offsets, encoded_docs)
    )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, encode):
    rows = [
        (None, "no id"),
        (-4, None),
        (0, ""),
        (3, "twice"),
        (3, "twice"),
        (2**62, " \n\t"),
    ]
    rows.insert(5, (7, generate_text(600_000, 1)))
    docs = with_conflicting_columns(documents(spark, rows[::-1]))
    tokens_written = write_token_files(docs, str(tmp_path), end_id=2)
    actual = (
        read_token_files(spark, str(tmp_path)).orderBy("start").toArrow().to_pylist()
    )
    assert [(row["doc_id"], row["ids"]) for row in actual] == [
        (n, encode(text)) for n, text in rows
    ]
    assert tokens_written == actual[-1]["start"] + actual[-1]["n_tokens"]
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("*.s8b"))
        < 2.5 * tokens_written
    )


def test_reads_single_document_and_detects_truncated_file(spark, tmp_path, encode):
    write_token_files(
        documents(spark, [(1, generate_text(3000, 1))] * 2), str(tmp_path), 2
    )
    [path] = tmp_path.glob("*.s8b")
    [segment] = read_segments(f"file:{path}")
    assert segment.document(1).tolist() == encode(generate_text(3000, 1))
    path.write_bytes(path.read_bytes()[:-20])
    with pytest.raises(ValueError, match="ends inside"):
        list(read_segments(f"file:{path}"))


def test_empty_input_writes_no_tokens_and_existing_output_is_rejected(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path), 2) == 0
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "a")]), str(tmp_path), 2)


def test_failed_write_leaves_no_partial_file_and_retry_overwrites(tmp_path):
    path = f"file:{tmp_path}/part"
    for content in (b"first attempt", b"second"):
        with create_file(path) as stream:
            stream.write(content)
    with pytest.raises(KeyError), create_file(path) as stream:
        stream.write(b"half")
        raise KeyError
    assert [entry.read_bytes() for entry in tmp_path.iterdir()] == [b"second"]
