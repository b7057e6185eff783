"""Licence scans: passages compared with licence templates by Dice coefficient over word bigrams.

Text is reduced to lower-case words, so wrapping, case and punctuation don't matter. A template of
b bigrams can only reach the threshold t in a text with at least b * t / (2 - t) bigrams of its own
among them; templates outside that bound are skipped, and few texts have any left. A licence is
found anywhere in a text, with words left out or added: every window that begins and ends with a
bigram of the template counts, up to (2 - t) / t times the template's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetline.functions.shipping import ship_by_value
from fleetline.llm.batches import slices
from fleetline.llm.contamination import words_of
from fleetline.llm.license_templates import TEMPLATES

THRESHOLD = 0.8
#: Cells of windows compared at a time, which bounds memory.
_CELLS = 1 << 20

_LICENSES = "array<struct<license:string,start:int,end:int,score:double>>"


class TemplateIndex:
    """The bigrams of all templates, and which template holds which."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        self.threshold = threshold
        split = [(name, words_of(text)) for name, text in templates]
        split = [(name, words) for name, words in split if len(words) > 1]
        self.names = [name for name, _ in split]
        self.numbers = {w: i for i, w in enumerate(sorted({w for _, words in split for w in words}), start=1)}
        self.lengths = [len(words) for _, words in split]
        grams = [np.unique(self.bigrams(words)) for _, words in split]
        self.grams = np.unique(np.concatenate([*grams, np.zeros(0, np.int64)]))
        self.sizes = np.array([len(g) for g in grams])
        self.holds = np.zeros((len(self.grams), len(grams)), dtype=bool)
        for i, g in enumerate(grams):
            self.holds[np.searchsorted(self.grams, g), i] = True

    def bigrams(self, words: list[bytes]) -> np.ndarray:
        """One number a pair of neighbours; 0 if either is in no template."""
        ids = np.fromiter(map(self.numbers.get, words, iter(int, 1)), dtype=np.int64, count=len(words))
        return np.where((ids[:-1] > 0) & (ids[1:] > 0), ids[:-1] * (len(self.numbers) + 1) + ids[1:], 0)

    def scan(self, text: str | None) -> list[dict]:
        words = words_of(text)
        if len(words) < 2 or not len(self.grams):
            return []
        own = self.bigrams(words)
        at = np.flatnonzero(own)
        place = np.minimum(np.searchsorted(self.grams, own[at]), len(self.grams) - 1)
        shared = self.grams[place] == own[at]
        at, place = at[shared], place[shared]
        least = self.sizes * self.threshold / (2 - self.threshold)
        likely = np.flatnonzero(self.holds[np.unique(place)].sum(axis=0) >= least - 1e-9)
        if not len(likely):
            return []
        before = _last_places(words)
        found = np.concatenate([self._windows(before, at[self.holds[place, t]], int(t), float(least[t])) for t in likely], axis=1)
        score, start, end, t = found
        usual = np.array(self.lengths)[t.astype(np.int64)]
        order = np.lexsort((t, start, np.abs(end - start - usual), -np.minimum(end - start, usual), -score))
        taken, out = bytearray(len(words)), []
        for value, first, last, which in found[:, order].T.tolist():
            first, last = int(first), int(last)
            if taken.find(1, first, last) < 0:
                taken[first:last] = b"\1" * (last - first)
                out.append({"license": self.names[int(which)], "start": first, "end": last, "score": value})
        return sorted(out, key=lambda o: o["start"])

    def _windows(self, before: np.ndarray, hits: np.ndarray, t: int, least: float) -> np.ndarray:
        """Score, start, end and template of all windows that begin and end at a hit and reach the threshold."""
        width = min(int((self.lengths[t] - 1) * (2 - self.threshold) / self.threshold + 1e-9), len(before))
        starts = hits[np.searchsorted(hits, hits + width) - np.arange(len(hits)) >= least - 1e-9]
        hit = np.zeros(len(before) + width, dtype=bool)
        hit[hits] = True
        hit = sliding_window_view(hit, width)
        before = sliding_window_view(np.append(before, np.full(width, len(before))), width)
        out = [np.zeros((4, 0))]
        for part in np.array_split(starts, len(starts) * width // _CELLS + 1):
            new = before[part] < part[:, None]
            common = np.cumsum(new & hit[part], axis=1, dtype=np.int32)
            score = 2 * common / (np.cumsum(new, axis=1, dtype=np.int32) + self.sizes[t])
            row, last = np.nonzero(hit[part] & (score >= self.threshold))
            out.append(np.stack([score[row, last], part[row], part[row] + last + 2, np.full(len(row), t)]))
        return np.concatenate(out, axis=1)


def _last_places(words: list[bytes]) -> np.ndarray:
    """For each bigram of a text, where it last stood before; -1 if it is new."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    pairs = ids[:-1] * len(numbers) + ids[1:]
    order = np.argsort(pairs, kind="stable")
    again = pairs[order[1:]] == pairs[order[:-1]]
    before = np.full(len(pairs), -1)
    before[order[1:][again]] = order[:-1][again]
    return before


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """All columns of ``docs`` with ``licenses`` (replaced if there): the licences in its text by place.

    Each has ``license``, ``start`` and ``end`` (words, end exclusive) and ``score``, the Dice coefficient, at least
    ``threshold``. Of passages that overlap the best counts, then the one with most of a template's length, then the first. Null and empty texts hold none.
    """
    columns = [c for c in docs.columns if c != "licenses"]
    at = columns.index(text_col)
    index = TemplateIndex(templates, threshold)
    out = docs.select(*columns).withColumn("licenses", F.lit(None).cast(_LICENSES))
    schema = T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in out.schema])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            found = [index.scan(t) for t in part.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, part.schema.field("licenses").type)], schema=part.schema)

    return out.mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document names or contains; ``license`` is the one with the best match."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "licenses")
    best = F.array_sort("licenses", lambda a, b: F.when(a["score"] > b["score"], -1).when(a["score"] < b["score"], 1).otherwise(a["start"] - b["start"]))
    return found.withColumn("license", F.get(best, F.lit(0))["license"])


ship_by_value(__name__)
