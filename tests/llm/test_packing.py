"""Packed sequences hold every token once, and less padding in all than one sequence holds."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetline.llm.packing import ByteLevelEncoder, document_packing, pack, pack_histogram

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_ids_equal_the_library(tokenizer):
    encoder = ByteLevelEncoder(open(PATH, encoding="utf-8").read())
    rng = random.Random(4)
    odd = ["", " ", "a  b \n\n c", "it's I'LL", "a<|endoftext|> b", "½ ² 日本語 🙂​\xa0x", "x" * 20_000, "\x00\x85 　a"]
    noise = ["".join(chr(rng.choice([32, 10, rng.randrange(33, 0x3000), rng.randrange(0xE000, 0x1FFFF)])) for _ in range(60)) for _ in range(300)]
    for text in odd + noise:
        assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("counts", [{}, {600: 1000}, {700: 999, 1: 5}, {1024: 3, 1: 10**9}, {i: 7 * i % 13 for i in range(1, 1025)}])
def test_histogram_is_packed_without_gaps(counts):
    placed = pack_histogram(counts, 1024)
    tokens = sum(length * n for length, n in counts.items())
    assert sum(pieces * taken for _, _, pieces, _, taken, _, _ in placed) == tokens
    assert max((s + pieces for _, _, pieces, _, _, s, _ in placed), default=0) == -(-tokens // 1024)


def test_whole_texts_are_kept_whole_where_they_fit():
    assert all(taken == length for length, _, _, _, taken, _, _ in pack_histogram({1000: 5, 24: 7, 600: 2, 400: 2}, 1024))


def check(rows, texts, tokenizer, capacity):
    """``rows`` are (id, start, checksum, length, doc_tokens, sequence, offset)."""
    left = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4") for i, t in texts.items()}
    at = dict.fromkeys(texts, 0)
    for i, start, checksum, length, total, _, _ in sorted(rows, key=lambda r: (r[0], r[1])):
        assert (start, total) == (at[i], len(left[i])) and length > 0
        assert checksum == zlib.crc32(left[i][start : start + length].tobytes())
        at[i] += length
    assert at == {i: len(t) for i, t in left.items()}
    filled = {}
    for _, _, _, length, _, sequence, offset in sorted(rows, key=lambda r: (r[5], r[6])):
        assert offset == filled.get(sequence, 0)
        filled[sequence] = offset + length
    assert max(filled.values()) <= capacity and sum(capacity - n for n in filled.values()) < capacity


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, tables, tokenizer, scale):
    folder = str(tables / scale)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = document_packing(spark, folder).collect()
    check([(r.doc_id, r.start, r.ids_crc32, r.length, r.doc_tokens, r.sequence_id, r.offset) for r in got], texts, tokenizer, 1024)


def test_odd_rows(spark, tokenizer):
    texts = {1: None, 2: "", 3: "word " * 30_000, 4: "one <|endoftext|> two", 5: "same text", 6: "same text"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ids string").repartition(3)
    got = pack(docs, PATH, capacity=16).collect()
    check([(r.doc_id, r.start, zlib.crc32(r.ids), len(r.ids) // 4, r.doc_tokens, r.sequence_id, r.offset) for r in got], texts, tokenizer, 16)
    repeated = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b")], "doc_id long, text string")
    assert sum(len(r.ids) for r in pack(repeated, PATH).collect()) == 3 * 3 * 4
    assert pack(docs.limit(0), PATH).collect() == []
