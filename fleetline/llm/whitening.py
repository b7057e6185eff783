"""Whitening embeddings: leading principal components of centred vectors, each scaled to deviation one.

Golub-Kahan-Lanczos bidiagonalisation finds them without a covariance matrix. Each step sends one direction to all
tasks, which multiply their centred rows with it and its result back with the rows (Xv, then its product
with X transposed), and sum what they have. The left vectors, one number a row, are never stored: each is X times a known
short vector, so both sides can be kept fully orthogonal on the driver. The singular values of the small
bidiagonal matrix are those of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.functions.shipping import ship_by_value
from fleetline.llm.batches import new_name, staged

BLOCK_BYTES = 4 << 20
#: Shares of the largest singular value, or of all variance, that count as rounding.
EXACT, NOTHING = 1e-14, 1e-12


@dataclass
class Whitening:
    """``components`` are unit rows by falling variance; ``sums`` are exact for whole numbers below 2^53 in total."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.components.T / self.deviations


def finite(vector: Column) -> Column:
    """Not null, and without null or non-finite entries."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def bidiagonalise(product: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int, total: float, wanted: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors (rows) and singular values of a matrix X with ``size`` columns.

    ``product(w)`` gives the squared length of Xw, and X transposed times Xw. ``total`` is the sum of all squared singular values:
    the search ends once the wanted ones are exact and what is left of it can't hide a larger one.
    """
    rng = np.random.default_rng(seed)
    right, short, back = (np.zeros((0, size)) for _ in range(3))  # v, the w with u = Xw, and X transposed times u
    diagonal: list[float] = []
    beside: list[float] = []
    scale = np.sqrt(total)
    v, length = rng.standard_normal(size), 0.0
    while True:
        if length <= EXACT * scale:  # the space is used up: go on in any direction outside of it
            v, length = rng.standard_normal(size), 0.0
            for _ in range(3):
                v = v - right.T @ (right @ v)
                v /= np.linalg.norm(v)
        right = np.vstack([right, v])
        w = v
        for _ in range(2):
            w = w - short.T @ (back @ w)
        square, p = product(w)
        alpha = np.sqrt(square)
        if alpha <= NOTHING * scale:
            alpha, w, p = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, p = w / alpha, p / alpha
        short, back = np.vstack([short, w]), np.vstack([back, p])
        diagonal.append(alpha)
        left, values, turn = np.linalg.svd(np.diag(diagonal) + np.diag(beside, 1))
        v = p
        for _ in range(2):
            v = v - right.T @ (right @ v)
        length = float(np.linalg.norm(v))
        found = min(wanted, len(values))
        exact = (length * np.abs(left[-1, :found]) <= EXACT * values[0]).all()
        if len(values) == size or (found == wanted and exact and total - (values**2).sum() < values[found - 1] ** 2):
            return turn[:found] @ right, values[:found]
        v = v / length if length else v
        beside.append(length if length > EXACT * scale else 0.0)


def fit_whitening(rows: DataFrame, components: int = 8, vector_col: str = "embedding") -> Whitening | None:
    """Learn from every row. Directions without variance aren't components, so there may be fewer than asked for.

    Vectors that are null, empty, of another length than most, or hold null or non-finite entries take no part; equal rows
    count each. None if no vector is left.
    """
    vectors = rows.select(F.col(vector_col).cast("array<double>").alias("v")).where(finite(F.col("v")) & (F.size("v") > 0))
    common = vectors.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("d")).first()
    if common is None:
        return None
    size = common.d

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK_BYTES // (8 * size))
        for batch in batches:
            flat = batch.column("v").flatten().to_numpy()
            cuts = [flat[i : i + step * size].tobytes() for i in range(0, len(flat), step * size)]
            yield pa.RecordBatch.from_arrays([pa.array(cuts, pa.binary())], ["block"])

    # every step reads all vectors once more, so they are kept as raw blocks that need no decoding
    blocks = staged(vectors.where(F.size("v") == size).mapInArrow(block, "block binary"), "vectors")

    def summed(work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for raw in batch.column("block"):
                    part = work(np.frombuffer(raw.as_buffer()).reshape(-1, size))
                    total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], ["place", "value"])

        got = blocks.mapInArrow(each, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        return got["value"].to_numpy()[np.argsort(got["place"].to_numpy())]

    sums = summed(lambda x: x.sum(axis=0))
    mean = sums / common.n

    def product(w: np.ndarray) -> tuple[float, np.ndarray]:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            u = centred @ w
            return np.append(u @ centred, u @ u)

        got = summed(both)
        return float(got[-1]), got[:-1]

    total = float(summed(lambda x: np.array([((x - mean) ** 2).sum()]))[0])
    if not total:
        return Whitening(common.n, sums, np.zeros((0, size)), np.zeros(0), np.zeros(0))
    found, values = bidiagonalise(product, size, total, min(components, size))
    varied = values**2 > NOTHING * total
    found, values = found[varied], values[varied]
    found = found * np.sign(found[np.arange(len(found)), np.abs(found).argmax(axis=1)])[:, None]
    model = Whitening(common.n, sums, found, values / np.sqrt(common.n), values**2 / total)

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return np.append(white.T @ white, white.sum(axis=0))

    got, k = summed(moments) / common.n, len(values)
    model.identity_error = float(np.abs(got[: k * k].reshape(k, k) - np.outer(got[k * k :], got[k * k :]) - np.eye(k)).max())
    return model


def whiten(rows: DataFrame, model: Whitening, vector_col: str = "embedding", white_col: str = "whitened") -> DataFrame:
    """All columns of ``rows`` with ``white_col`` (replaced if there), the row's value in each component; null for a vector that can't have one."""
    kept = rows.select(*[c for c in rows.columns if c != white_col])
    own = new_name(kept)
    columns = [*kept.columns, own]
    size = model.components.shape[1]
    vector = F.col(vector_col).cast("array<double>")
    ready = kept.withColumn(own, F.when(finite(vector) & (F.size(vector) == size), vector))
    schema = ready.schema
    for field in schema:
        field.nullable = True

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(own)
            white = model.apply(column.drop_null().flatten().to_numpy().reshape(-1, size))
            lengths = np.where(column.is_valid().to_numpy(zero_copy_only=False), white.shape[1], 0)
            ends = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
            values = pa.ListArray.from_arrays(ends, pa.array(white.ravel()), mask=column.is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values.cast(column.type)], columns)

    return ready.mapInArrow(project, schema).withColumnRenamed(own, white_col)


def embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's place along the eight directions in which embeddings differ most, all on one scale.

    Entries are first rounded to steps of 1/1024, as whole numbers, so that sums over them are exact. ``deviation`` is null
    where it exceeds a long.
    """
    given = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    rows = given.where(finite(F.col("v"))).select("vec_id", F.transform("v", lambda c: F.floor(1024 * c) + 100_000).alias("x"))
    model = fit_whitening(rows, vector_col="x")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    times_n = lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n).cast("long")), s)
    apart = F.zip_with("x", F.lit([int(s) for s in model.sums]).cast("array<long>"), times_n)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    white = whiten(rows.withColumn("deviation", deviation), model, vector_col="x").where("whitened is not null")
    each = white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    share = F.element_at(F.lit(model.explained.tolist()).cast("array<double>"), F.col("place") + 1)
    number = (F.col("place") + 1).alias("component")
    return each.select("vec_id", number, F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(model.identity_error).alias("identity_error"))


ship_by_value(__name__)
