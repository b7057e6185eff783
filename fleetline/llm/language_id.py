"""Language identification: multinomial naive Bayes over hashed character bigrams and trigrams.

Training counts n-grams per language over all labelled texts, map-side first. The model is a
matrix of log-probabilities (buckets x languages), small enough by construction to send to every
task, where texts are scored in numpy over the n-grams they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.functions.shipping import ship_by_value
from fleetline.llm.batches import slices, texts_of

BITS = 14
BUCKETS = 1 << BITS
UNKNOWN = "und"
#: A text of so many n-grams, about a line, counts by 0.7 when its fit is judged; shorter ones by less.
FEW_NGRAMS = 200
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For each code point of the basic plane: itself if a letter, else 0. Higher planes count as letters."""
    if not _letters:
        _letters.append(np.array([i if chr(i).isalpha() else 0 for i in range(1 << 16)], dtype=np.uint32))
    return _letters[0]


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed bigrams and trigrams of lower-cased texts, and where each text starts.

    Other characters than letters count as one kind of gap; an n-gram with two gaps side by side goes
    to the unused bucket ``BUCKETS``, so none reaches over two texts.
    """
    padded = [f" {t.lower()} " for t in texts]
    starts = np.cumsum([0, *map(len, padded)])[:-1]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(codes < 1 << 16, _letter_table()[np.minimum(codes, 0xFFFF)], codes)
    a = codes * np.uint32(0x9E3779B1)
    b = np.append(codes[1:], 0).astype(np.uint32) * np.uint32(0x85EBCA77)
    c = np.append(codes[2:], [0, 0])[: len(codes)].astype(np.uint32) * np.uint32(0xC2B2AE3D)
    gap = (a == 0) & (b == 0)
    mix = lambda h: (((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BITS)).astype(np.int32)
    two, three = mix(a + b + np.uint32(1)), mix(a + b + c + np.uint32(2))
    two[gap] = BUCKETS
    three[gap | ((b == 0) & (c == 0))] = BUCKETS
    return two, three, starts


@dataclass
class LanguageModel:
    """``weights[bucket]`` holds each language's log-probability; the last row, for gaps, is zero.

    ``usual`` and ``spread`` are the mean and deviation of the log-probability of a language's own n-grams.
    """

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray
    usual: np.ndarray
    spread: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float], list[float]]:
        """The likeliest language of each text, its posterior, and how far the text strays from that language.

        The posterior only compares the learned languages. Straying tells whether a text is in any of them: how much
        less likely its n-grams are on average than usual for the language, with less weight if there are few.
        """
        if not self.languages or not texts:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
        two, three, starts = ngram_buckets(texts)
        logs = np.add.reduceat(self.weights[two] + self.weights[three], starts, axis=0, dtype=np.float64) + self.prior
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        score = 1.0 / odds.sum(axis=1)
        grams = np.add.reduceat((two < BUCKETS) + (three < BUCKETS).astype(np.int64), starts)
        fit = (logs - self.prior)[np.arange(len(best)), best] / np.maximum(grams, 1)
        astray = (self.usual[best] - fit) * np.sqrt(grams / (grams + FEW_NGRAMS))
        known = [any(map(str.isalpha, t)) for t in texts]
        kept = lambda values: [float(v) if k else 0.0 for v, k in zip(values, known)]
        return [self.languages[i] if k else UNKNOWN for i, k in zip(best, known)], kept(score), kept(astray)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row with a text and a language; ties in later predictions go to the first language by name."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    priors = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(priors)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS + 1), dtype=np.int64)
        place = {name: i for i, name in enumerate(languages)}
        for part in slices(batches, "text"):
            two, three, starts = ngram_buckets(texts_of(part, "text"))
            row = np.array([place[name] for name in part.column("lang").to_pylist()]) * (BUCKETS + 1)
            row = np.repeat(row, np.diff(np.append(starts, len(two))))
            for grams in (two, three):
                counts += np.bincount(row + grams, minlength=counts.size).reshape(counts.shape)
        lang, bucket = np.nonzero(counts[:, :BUCKETS])
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.int32()), pa.array(bucket, pa.int32()), pa.array(counts[lang, bucket], pa.int64())], ["lang", "bucket", "n"])

    summed = rows.mapInArrow(count, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((BUCKETS, len(languages)), smoothing)
    counts[summed["bucket"].to_numpy(), summed["lang"].to_numpy()] += summed["n"].to_numpy()
    weights = np.vstack([np.log(counts / counts.sum(axis=0)), np.zeros((1, len(languages)))]).astype(np.float32)
    prior = np.log(np.array([priors[name] for name in languages], dtype=float) / max(1, sum(priors.values())))
    share = np.exp(weights[:-1].astype(np.float64))
    usual = (share * weights[:-1]).sum(axis=0)
    spread = np.sqrt((share * (weights[:-1] - usual) ** 2).sum(axis=0))
    return LanguageModel(languages, prior, weights, usual, spread)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", astray_col: str | None = None, lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """All columns of ``docs`` with ``lang_col`` and ``score_col``, the posterior of that language (replaced if there).

    Texts that are null or hold no letter get ``und`` and 0, as does every text if the model has learned no language.
    ``astray_col`` names a further column for how far each text strays from its language.
    """
    new = [lang_col, score_col, *([astray_col] if astray_col else [])]
    columns = [c for c in docs.columns if c not in new]
    at = columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            lang, *numbers = model.predict([t or "" for t in part.column(at).to_pylist()])
            found = [pa.array(lang, pa.string()), *[pa.array(n, pa.float64()) for n in numbers]]
            yield pa.RecordBatch.from_arrays([*part.columns, *found[: len(new)]], [*columns, *new])

    kept = docs.select(*columns)
    schema = kept.select("*", F.lit("").cast("string").alias(new[0]), *[F.lit(0.0).alias(name) for name in new[1:]]).schema
    for field in schema:
        field.nullable = True
    return kept.mapInArrow(score, schema)


def language_ranges(labelled: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> dict[str, float]:
    """How far a text of each language may stray from it: a quarter more than all but a thousandth of its labelled texts do.

    The few left out may be mislabelled. Where texts are few or all alike, the spread of single n-grams is the range.
    """
    own = identify(labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")), model, astray_col="astray")
    seen = own.where(F.col("lang") == F.col("lang_pred")).groupBy("lang").agg(F.percentile_approx("astray", 0.999, 10_000).alias("most"))
    most = {r.lang: r.most for r in seen.collect()}
    return {name: max(1.25 * most.get(name, 0.0), float(s)) for name, s in zip(model.languages, model.spread)}


def held_out(key: Column) -> Column:
    """A third of all rows, by a checksum of their key, that no model here learns from."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled two thirds; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    scored = identify(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


ship_by_value(__name__)
