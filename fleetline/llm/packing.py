"""Packing tokenized documents into sequences of one length with next to no padding.

Documents longer than a sequence are cut into full sequences and a rest. Which piece goes where is
decided on the histogram of piece lengths alone, which has as many rows as a sequence has tokens:
longest lengths first, each into the packs that are emptiest. Packs are only opened as far as all
tokens together need; a length that then fits nowhere is cut to fill the emptiest packs, so all packs together
have less room left than one holds. Pieces find their place by their rank among those of equal length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetline.functions.shipping import ship_by_value
from fleetline.llm.batches import slices, staged, texts_of

#: How byte-level vocabularies cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PLACEMENT = "length int, first long, pieces long, cut int, taken int, sequence long, offset int"


class ByteLevelEncoder:
    """Token ids of a text as the tokenizer file defines them, without added special tokens.

    Texts that hold the string of a special token, which becomes that token, go to the file's own library. All
    others give the same ids several times faster by merging bytes by rank.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        cut, model = parts["pre_tokenizer"] or {}, parts["model"]
        plain = parts["normalizer"] is None and not model.get("ignore_merges") and not model.get("dropout")
        if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True) or not plain:
            raise ValueError("only byte-level vocabularies without a normalizer or a leading space are supported")
        self.library = Tokenizer.from_str(definition)
        self.special = [token["content"] for token in parts["added_tokens"]]
        # the file writes bytes as printable characters: those that are printable as themselves, the others from 256 on
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in word): i for word, i in model["vocab"].items() if word not in self.special}
        self.ranked = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.ranked.encode_ordinary(text)


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int, int]]:
    """Where the pieces of each length go: shortest pack first, longest lengths first.

    ``counts`` maps lengths up to ``capacity`` to numbers of pieces. A placement (length, first, pieces, cut, taken,
    sequence, offset) puts ``taken`` tokens, from the ``cut``-th on, of each of the ``pieces`` pieces of a length from the
    rank ``first`` on at ``offset`` into as many sequences, from number ``sequence`` on.
    """
    needed = -(-sum(length * n for length, n in counts.items()) // capacity)
    waiting = {length: [(length, 0, n, 0)] for length, n in counts.items() if n}
    packs: dict[int, list[tuple[int, int]]] = {}  # by free room: the first sequence and how many
    opened, placements = 0, []
    for size in range(capacity, 0, -1):
        same = waiting.pop(size, [])
        while same:
            length, first, n, cut = same.pop()
            room = max(packs, default=0)
            if room < size and opened < needed:
                room, sequence, free = capacity, opened, min(n, needed - opened)
                opened += free
            else:
                sequence, free = packs[room].pop()
                if free > n:
                    packs[room].append((sequence + n, free - n))
                if not packs[room]:
                    del packs[room]
            put, taken = min(n, free), min(size, room)
            placements.append((length, first, put, cut, taken, sequence, capacity - room))
            if room > taken:
                packs.setdefault(room - taken, []).append((sequence, put))
            if taken < size:
                waiting.setdefault(size - taken, []).append((length, first, put, cut + taken))
            if put < n:
                same.append((length, first + put, n - put, cut))
    return placements


def _pieces(docs: DataFrame, definition: str, capacity: int, end: int) -> DataFrame:
    """Documents as token pieces of at most ``capacity``, numbered within each task and length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(definition)
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for part in slices(batches, "text"):
            rows, starts, totals, ids, numbers = [], [], [], [], []
            for row, text in enumerate(texts_of(part, "text")):
                tokens = np.array([*encoder.encode(text), end], dtype="<u4")
                for start in range(0, len(tokens), capacity):
                    piece = tokens[start : start + capacity]
                    rows.append(row)
                    starts.append(start)
                    totals.append(len(tokens))
                    ids.append(piece.tobytes())
                    numbers.append(seen[len(piece)])
                    seen[len(piece)] += 1
            columns = [part.column("id").take(pa.array(rows, pa.int64())), *[pa.array(x, pa.int64()) for x in (starts, totals)], pa.array(ids, pa.binary()), pa.array(numbers, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "doc_tokens", "ids", "number"])

    kind = docs.schema["id"].dataType.simpleString()
    pieces = docs.mapInArrow(cut, f"id {kind}, start long, doc_tokens long, ids binary, number long")
    return pieces.withColumns({"length": (F.octet_length("ids") / 4).cast("int"), "task": F.spark_partition_id()})


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its document's id, ``start`` (tokens before it), ``ids`` (little-endian 32-bit), ``doc_tokens``,
    and its place, ``sequence_id`` and ``offset``.

    Every document ends with the token ``end``, so null and empty texts are packed as that token alone. Repeated rows and null
    ids are packed like any other. All sequences together lack fewer than ``capacity`` tokens. An empty table gives an empty one.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    pieces = staged(_pieces(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), definition, capacity, end), "pieces")
    held = staged(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-lengths")
    counts = {r.length: r.n for r in held.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(pack_histogram(counts, capacity), _PLACEMENT)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = held.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(ranks, ["length", "task"]).withColumn("rank", F.col("before") + F.col("number"))
    # placements depend on the histogram of at most ``capacity`` lengths, never on the number of documents
    placed = ranked.join(F.broadcast(places), "length").where("rank >= first and rank < first + pieces")
    return placed.select(
        F.col("id").alias(id_col),
        (F.col("start") + F.col("cut")).alias("start"),
        F.substring("ids", 4 * F.col("cut") + 1, 4 * F.col("taken")).alias("ids"),
        "doc_tokens",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
        F.col("offset").cast("long").alias("offset"),
    )


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 1,024, with a checksum of each piece."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    packed = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return packed.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


ship_by_value(__name__)
