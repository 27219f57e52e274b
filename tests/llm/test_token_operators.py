"""Encoding, packing and token records against the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from loadprism.llm.chunked_bpe import encode_and_decode
from loadprism.llm.cutting_stock import plan_patterns
from loadprism.llm.packing import narrow, pack_documents, token_pieces, widened
from loadprism.llm.text_encoder import TextEncoder, tokenizer_file
from loadprism.llm.token_records import frames, read_token_records, token_positions, write_token_records

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
PARTS = [*"ab c.,!\n\t '3é中  ", "  ", "'s", "<|endoftext|>", " the", "word", "...", ").", "\r\n"]


def made_up_texts():
    """Random mixtures of words, marks and white space, with nulls, copies and a long text."""
    draw = random.Random(4)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(200))) for _ in range(120)]
    return [*texts, None, "", texts[0], " ".join(texts[:60]) * 3, "no white space" * 200]


def tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file(name))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string").repartition(3).cache()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_give_the_same_ids(docs, name):
    plain = tokenizer(name)
    found = {r.doc_id: r for r in encode_and_decode(docs, tokenizer_file(name)).collect()}
    for i, text in enumerate(made_up_texts()):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].decoded == plain.decode(ids, skip_special_tokens=False)


def test_packing(docs):
    plain = tokenizer("byte_bpe_50k.json")
    rows = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), length=64).collect()
    for i, text in enumerate(made_up_texts()):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [t for r in own for t in r.ids]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert {r.doc_tokens for r in own} == {len(ids)}
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_pieces_take_two_bytes_an_id(docs):
    rows = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, length=64).collect()
    assert rows and all(len(r.packed) == 2 * r.length for r in rows)


def test_ids_of_any_size_come_back():
    pieces = [[0], [65_535, 1], [65_536, 2, 3], [7] * 5]
    packed = [narrow(np.array(p, "<u4").tobytes()) for p in pieces]
    assert [len(p) for p in packed] == [2, 4, 12, 10]
    assert widened(pa.array(packed), pa.array([len(p) for p in pieces])).to_pylist() == pieces


@pytest.mark.parametrize("counts", [[0] * 8, [5, 0, 0, 3, 0, 0, 0, 9], [1000, 700, 300, 900, 100, 50, 10, 4]])
def test_patterns_place_every_piece(counts):
    plan = plan_patterns(np.array(counts))
    lengths = np.arange(1, len(counts) + 1)
    assert sum((p * n for p, n in plan), np.zeros(len(counts), int)).tolist() == counts
    assert all(p @ lengths <= len(counts) for p, _ in plan)
    assert sum(n for _, n in plan) <= np.ceil(np.dot(counts, lengths) / len(counts)) * 1.02 + 2


def test_token_records(spark, docs, scratch):
    plain = tokenizer("word_bpe_49k.json")
    index = write_token_records(docs, f"{scratch}/tokens", tokenizer_file("word_bpe_49k.json"), end_id=2)
    placed = {r.doc_id: r for r in token_positions(index).collect()}
    stored = {r.doc_id: r.ids for r in read_token_records(spark, f"{scratch}/tokens").collect()}
    start = 0
    for i, text in enumerate(made_up_texts()):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert stored[i] == ids
        assert (placed[i].start, placed[i].n_tokens) == (start, len(ids))
        assert placed[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    one = placed[3]
    with open(one.file.removeprefix("file:"), "rb") as file:
        file.seek(one.offset)
        data = file.read(one.length) + b"\n"
    assert next(frames(data))[2] == 3
    with pytest.raises(ValueError, match="damaged"):
        next(frames(data[:-8] + b"\0" + data[-7:]))


def test_token_records_without_document_id(spark, scratch):
    rows = [(None, "the word"), (3, "a word"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = write_token_records(docs, f"{scratch}/tokens", tokenizer_file("word_bpe_49k.json"), end_id=2)
    plain = tokenizer("word_bpe_49k.json")
    expected = [(i, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows]
    stored = [(r.doc_id, r.ids) for r in read_token_records(spark, f"{scratch}/tokens").collect()]
    assert sorted(stored, key=str) == sorted(expected, key=str)
    placed = sorted(token_positions(index).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in placed] == [None, None, 3]
    assert placed[2].start == placed[0].n_tokens + placed[1].n_tokens


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_letter_before_a_stop(name):
    encoder = TextEncoder(tokenizer_file(name))
    letters = [chr(c) for c in range(0x30000) if chr(c).isalnum()]
    texts = [f"a{letter}{stop} b" for letter in letters for stop in ".,"]
    assert encoder.encode(texts) == encoder.encode_plain(texts)


def test_letters_that_become_a_letter_and_a_mark():
    encoder = TextEncoder(tokenizer_file("word_bpe_49k.json"))
    texts = ["TÜRKİYE CUMHURİYETİ, ANKARA", "পড়য়. এবং", "बड़ड़, और"]
    assert encoder.encode(texts) == encoder.encode_plain(texts)
