"""Text quality by a regularised quadratic discriminant over document statistics.

Each class is a normal distribution over transformed statistics of a text. Its covariance is
shrunk towards the diagonal, so it stays invertible when few rows are labelled. The score is
the difference of the two log-densities, with Mahalanobis distances from Cholesky factors that are
computed once. Means and covariances come from sums that each task adds up over its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.functions.shipping import ship_by_value
from fleetline.llm.batches import slices, staged
from fleetline.llm.language_id import held_out

STATISTICS = ["log_words", "word_length", "unique_words", "repeated_words", "symbols", "digits", "upper", "line_words", "bar_words", "repeated_lines"]

_UPPER, _LOWER, _DIGIT, _SPACE, _PLAIN, _SYMBOL, _WIDE = range(7)


def _byte_kind(b: int) -> int:
    c = chr(b)
    if b > 127:
        return _WIDE
    if c.isspace():
        return _SPACE
    return _UPPER if c.isupper() else _LOWER if c.islower() else _DIGIT if c.isdigit() else _PLAIN if c in ".,;:'\"-()?" else _SYMBOL


_KINDS = bytes(map(_byte_kind, range(256)))


def statistics(text: str | None) -> list[float]:
    """The document statistics, with shares on a square-root scale; all 0 for a text without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    kinds = np.bincount(np.frombuffer(raw.translate(_KINDS), dtype=np.uint8), minlength=7)
    solid = max(1, len(raw) - int(kinds[_SPACE]))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    shares = [
        len(set(words)) / n**0.9,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        kinds[_SYMBOL] / solid,
        kinds[_DIGIT] / solid,
        kinds[_UPPER] / solid,
        len(lines) / n,
        words.count(b"|") / n,
        1 - len(set(lines)) / len(lines),
    ]
    return [float(np.log1p(n)), float(np.log(solid / n)), *np.sqrt(shares).tolist()]


@dataclass
class QualityModel:
    """Per class (0, 1): prior, mean, and the inverse of the covariance's Cholesky factor with its log-determinant."""

    centre: np.ndarray
    scale: np.ndarray
    classes: list[tuple[float, np.ndarray, np.ndarray, float]]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        if len(self.classes) < 2:
            return np.full(len(rows), self.classes[0][0] if self.classes else 0.5)
        z = (rows - self.centre) / self.scale
        logs = [np.log(prior) - half_log_det - 0.5 * (((z - mean) @ inverse.T) ** 2).sum(axis=1) for prior, mean, inverse, half_log_det in self.classes]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``x``, the statistics of its text."""
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            x = [statistics(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(x, pa.list_(pa.float64()))], ["id", "x"])

    measured = chosen.mapInArrow(measure, f"id {chosen.schema['id'].dataType.simpleString()}, x array<double>")
    return measured.withColumnRenamed("id", id_col)


def fit_quality(labelled: DataFrame, label_col: str = "quality", shrinkage: float = 0.1) -> QualityModel:
    """Learn from every row whose label is 0 or 1 and that has statistics ``x``; other rows are left out.

    With rows of one class only, every score is that class; with none it is 0.5.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1) & F.col("x").isNotNull()).select(F.col(label_col).cast("int").alias("label"), "x")
    size = len(STATISTICS) + 1

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for part in batches:
            x = _rows(part.column("x"))
            x = np.hstack([np.ones((len(x), 1)), x])
            label = part.column("label").to_numpy()
            for c in (0, 1):
                sums[c] += x[label == c].T @ x[label == c]
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(sums.reshape(2, -1).tolist(), pa.list_(pa.float64()))], ["label", "sums"])

    parts = rows.mapInArrow(moments, "label int, sums array<double>").select("label", F.posexplode("sums").alias("at", "x"))
    sums = np.zeros((2, size * size))
    for r in parts.groupBy("label", "at").agg(F.sum("x").alias("x")).collect():
        sums[r.label, r.at] = r.x
    sums = sums.reshape(2, size, size)
    n = sums[:, 0, 0]
    total = sums.sum(axis=0)
    centre = total[0, 1:] / max(1.0, total[0, 0])
    scale = np.sqrt(np.maximum(np.diag(total)[1:] / max(1.0, total[0, 0]) - centre**2, 1e-6))
    if not n.all():
        return QualityModel(centre, scale, [(float(n[1] > 0), centre, np.eye(size - 1), 0.0)] if n.any() else [])
    classes = []
    for c in (0, 1):
        mean = sums[c, 0, 1:] / n[c]
        covariance = (sums[c, 1:, 1:] / n[c] - np.outer(mean, mean)) / np.outer(scale, scale)
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + 0.02 * np.eye(size - 1)
        factor = np.linalg.cholesky(covariance)
        classes.append((n[c] / n.sum(), (mean - centre) / scale, np.linalg.inv(factor), float(np.log(np.diag(factor)).sum())))
    return QualityModel(centre, scale, classes)


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` with ``score``, the probability that a text is of class 1, in place of its statistics ``x``."""
    other = [c for c in measured.columns if c not in ("x", "score")]
    chosen = measured.select(*other, "x")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(model.score(_rows(part.column("x"))), pa.float64())], [*other, "score"])

    schema = chosen.select(*other, F.lit(0.0).alias("score")).schema
    for field in schema:
        field.nullable = True
    return chosen.mapInArrow(score, schema)


def _rows(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones; ``held_out`` marks the other third of all."""
    measured = staged(with_statistics(spark.read.parquet(f"{sf_dir}/documents.parquet")), "quality")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    model = fit_quality(measured.join(labels, "doc_id"))
    return score_quality(measured, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


ship_by_value(__name__)
