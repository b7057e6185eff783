"""Benchmark decontamination: find benchmark passages copied word for word into training texts.

Each task turns its share of the training texts into word numbers and builds a suffix array over
them, sorted to the depth of a window. Every suffix of every benchmark item is then binary-searched
in it, which gives all places of each window; places that continue one another join into the
longest verbatim match. The shards never meet: each document's result is complete in its task, so
nothing is shuffled. The items are sent to the tasks in blocks of a fixed size, one pass for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetline.functions.shipping import ship_by_value
from fleetline.llm.batches import new_name, slices, staged

WINDOW = 13
BLOCK_BYTES = 32 << 20

#: Word bytes are digits, ASCII letters (in lower case) and all bytes of non-ASCII characters.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

_FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("longest", T.IntegerType()),
    ]
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class ItemIndex:
    """The suffixes of a block of items, by the length of the window that each one starts."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        texts = [(name, words_of(text)) for name, text in items]
        texts = [(name, words) for name, words in texts if words]
        self.names = [name for name, _ in texts]
        self.numbers = {w: i for i, w in enumerate(sorted({w for _, words in texts for w in words}), start=1)}
        by_width: dict[int, list[tuple[list[int], int, int]]] = {}
        at = 0
        for item, (_, words) in enumerate(texts):
            ids = [self.numbers[w] for w in words]
            width = min(window, len(ids))
            by_width.setdefault(width, []).extend((ids[i : i + width], item, at + i) for i in range(len(ids) - width + 1))
            at += len(ids) + 1
        self.windows = []
        for width, found in sorted(by_width.items()):
            first = np.zeros(len(self.numbers) + 1, dtype=bool)
            grams = np.array([g for g, _, _ in found], dtype=np.int32)
            first[grams[:, 0]] = True
            self.windows.append((width, first, _keys(grams), np.array([i for _, i, _ in found]), np.array([p for _, _, p in found])))

    def matches(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest verbatim matches in a shard of word numbers (0: a word of no item, or a text's end): start, length, item."""
        known = ids > 0
        run = np.arange(len(ids)) - np.maximum.accumulate(np.where(known, -1, np.arange(len(ids))))
        until = np.append(np.flatnonzero(~known), len(ids))
        left = until[np.searchsorted(until, np.arange(len(ids)))] - np.arange(len(ids)) if len(ids) else run
        out = []
        for width, first, patterns, items, places in self.windows:
            suffixes = np.flatnonzero((left >= width) & first[ids])
            if not len(suffixes):
                continue
            keys = _keys(ids[suffixes[:, None] + np.arange(width)])
            order = np.argsort(keys, kind="stable")
            keys, suffixes = keys[order], suffixes[order]
            low, high = np.searchsorted(keys, patterns, "left"), np.searchsorted(keys, patterns, "right")
            n = high - low
            if not n.any():
                continue
            which = np.repeat(np.arange(len(n)), n)
            start = suffixes[np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
            # windows that follow one another in both texts lie on one diagonal and form one match
            diagonal, item = start - places[which], items[which]
            order = np.lexsort((start, diagonal, item))
            start, diagonal, item = start[order], diagonal[order], item[order]
            new = np.flatnonzero(np.r_[True, (np.diff(start) != 1) | (np.diff(diagonal) != 0) | (np.diff(item) != 0)])
            last = np.append(new[1:], len(start)) - 1
            out.append((start[new], start[last] - start[new] + width, item[new]))
        if not out:
            return (np.zeros(0, dtype=np.int64),) * 3
        return tuple(np.concatenate(x) for x in zip(*out))


def _keys(grams: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort as the rows do."""
    wide = np.ascontiguousarray(grams.astype(">u4"))
    return wide.view(f"S{4 * grams.shape[1]}").ravel()


def _union(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return merged


def _search(texts: list[str], earlier: list[dict | None], index: ItemIndex) -> list[dict]:
    numbers, ids, ends = index.numbers, [], []
    for text in texts:
        ids.extend(map(numbers.get, words_of(text), iter(int, 1)))
        ids.append(0)
        ends.append(len(ids))
    starts = np.array([0, *ends[:-1]])
    at, length, item = index.matches(np.array(ids, dtype=np.int32))
    out = [e or {"n_words": end - start - 1, "spans": [], "items": [], "longest": 0} for e, start, end in zip(earlier, starts.tolist(), ends)]
    row = np.searchsorted(starts, at, side="right") - 1
    order = np.argsort(row, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(row[order])) + 1):
        if len(part):
            r = int(row[part[0]])
            begins = (at[part] - starts[r]).tolist()
            spans = [(s["start"], s["end"]) for s in out[r]["spans"]] + list(zip(begins, [b + n for b, n in zip(begins, length[part].tolist())]))
            names = {index.names[i] for i in np.unique(item[part])} - {None}
            out[r] = {"n_words": out[r]["n_words"], "spans": _union(spans), "items": sorted(names | set(out[r]["items"])), "longest": max(out[r]["longest"], int(length[part].max()))}
    return out


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, found_col: str = "found") -> DataFrame:
    """All columns of ``docs`` plus ``found_col``: a struct of ``n_words``, ``spans``, ``items`` and ``longest``.

    ``spans`` are the word ranges (end exclusive) that lie inside a verbatim match with at least ``window``
    consecutive words of an item, or with a whole shorter item. ``items`` are the ids of the items matched, and
    ``longest`` is the longest match in words. Null or wordless texts and items match nothing; an item without
    an id still marks spans. A column of that name already in ``docs`` is replaced.

    Each block of items is searched in a job of its own, so a task holds one index at a time.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    columns = [c for c in docs.columns if c != found_col]
    at = columns.index(text_col)
    out = docs.select(*columns).withColumn(found_col, F.lit(None).cast(_FOUND))
    schema = T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in out.schema])
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        index = ItemIndex([(r.item, r.text) for r in own.collect()], window)

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, text_col):
                kind = part.schema.field(found_col).type
                found = _search([t or "" for t in part.column(at).to_pylist()], part.column(found_col).to_pylist(), index)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, kind)], schema=part.schema)

        out = (staged(out, "benchmark-hits") if block else out).mapInArrow(search, schema)
    return out


def contamination(found: DataFrame) -> DataFrame:
    """Add the counts and the verdict to the result of ``find_benchmark_text``.

    A document is contaminated if at least one word in twenty lies inside benchmark passages.
    """
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (
        found.withColumn("n_words", F.col("found.n_words"))
        .withColumn("n_hit", hit)
        .withColumn("n_items", F.size("found.items").cast("long"))
        .withColumn("items_sha256", F.sha2(F.array_join("found.items", ","), 256))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **names) -> DataFrame:
    """``docs`` without the contaminated ones, columns unchanged."""
    found = new_name(docs)
    hit = F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    searched = find_benchmark_text(docs, benchmark, found_col=found, **names)
    return searched.where((hit == 0) | (20 * hit < F.col(f"{found}.n_words"))).select(*docs.columns)


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of how many items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return contamination(found.select("doc_id", "found")).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", F.col("found.longest").alias("longest_match"))


ship_by_value(__name__)
