"""Token counts of whole texts without tokenizing most of them.

A SentencePiece BPE model whose pieces hold a space mark only at their start never merges
across the start of a run of spaces. So a text's count is the sum over its pre-tokens (spaces
plus the word after them), and a pre-token's count never changes. Counting runs map-side in two
tiers: a compact table of the model's own whole words, broadcast with the task's code (its size is
bounded by the vocabulary), then a bounded cache in each worker's task, which encodes a further
pre-token once. Nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.functions.shipping import ship_by_value
from fleetline.llm.batches import slices, texts_of

MARK = "▁"
CACHED_WORDS = 400_000
CACHED_LENGTH = 64

_SPACED = re.compile(" +[^ ]*")


class WordLengths(dict):
    """Tokens per pre-token (without its first space). Misses are encoded, and kept while they fit."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self[""] = 1  # a space mark of its own

    def __missing__(self, word: str) -> int:
        n = len(self.encoder.encode(word, num_threads=1))
        if len(word) <= CACHED_LENGTH:
            if len(self) > len(self.frequent) + CACHED_WORDS:
                self.clear()
                self.update(self.frequent)
                self[""] = 1
            self[word] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(MARK, " ")
        if text[0] == " " or "  " in text:
            words = [run[1:] for run in _SPACED.findall(" " + text)]
        else:
            words = text.split(" ")
        return sum(map(self.__getitem__, words))


def frequent_words(model: bytes) -> dict[str, int]:
    """The model's whole words, which it learned for being frequent, with their token counts.

    Raises ``ValueError`` for models whose counts don't add up over pre-tokens.
    """
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    if any(MARK in p.lstrip(MARK) for p in pieces) or encoder.normalize("ﬁ Ａ  a ") != f"{MARK}ﬁ{MARK}Ａ{MARK}{MARK}a{MARK}":
        raise ValueError("this model joins or rewrites text across words; its counts don't add up over words")
    words = [p[1:] for p in pieces if p.startswith(MARK) and p.strip(MARK) and p[1] != MARK]
    return dict(zip(words, map(len, encoder.encode(words, num_threads=1)), strict=True))


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096) -> DataFrame:
    """One row per input row: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts equal the library's for the whole text, without begin, end or added special tokens.
    Null and empty texts have 0 bytes and 0 tokens. Repeated rows and null ids give a row each.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    frequent = frequent_words(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = WordLengths(model, frequent)
        for part in slices(batches, "text"):
            tokens = pa.array([lengths.count(t) for t in texts_of(part, "text")], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("n_bytes"), tokens], ["id", "n_bytes", "n_tokens"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    sized = chosen.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = sized.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under the 32k piece vocabulary, for context limits and token budgets."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), model)


ship_by_value(__name__)
