"""Counts equal the tokenizer library's own for whole texts."""

from __future__ import annotations

import os

import pytest
import sentencepiece

from fleetline.llm.token_counts import WordLengths, count_tokens, document_token_counts, frequent_words

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "   a   b   ", "▁a ▁b▁", "a\n\nb\tc \n d", "<s>hi</s> <unk>", "naïve ﬁ Ａ １ é ​", "x" * 5000, "日本語 テキスト 🙂🙂  ", "\x00 a\x00b", "the " * 3000]


@pytest.fixture(scope="module")
def encoder():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_lengths_add_up(encoder):
    model = open(MODEL, "rb").read()
    lengths = WordLengths(model, frequent_words(model))
    assert [lengths.count(t) for t in ODD] == [len(encoder.encode(t)) for t in ODD]


def test_documents(spark, tables, encoder):
    folder = str(tables / "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = document_token_counts(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        n = len(encoder.encode(texts[r.doc_id] or ""))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((texts[r.doc_id] or "").encode()), n > 4096)


def test_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, None, 7), (1, "one two", 7), (1, "one two", 7), (None, "one", 7)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), MODEL, limit=1).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.over_limit) for r in got) == [(0, 1, False), (1, 0, False), (1, 2, True), (1, 2, True)]
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), MODEL).collect() == []
