"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: principal directions, then a learned rotation that loses least in
rounding (iterative quantisation). A code is split into substrings and each substring is indexed.
Two codes within ``radius`` bits agree to within radius / substrings bits in at least one substring,
so probing the near buckets of every index finds all of them; those within the radius are ranked by
their original vectors. The index is sharded: a task holds one shard and answers one block of
queries, and only each query's best few rows per shard meet again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetline.functions.shipping import ship_by_value

SUBSTRINGS = 8
SHARD_ROWS = 8192
BLOCK_QUERIES = 16384


@dataclass
class BinaryCodes:
    """A projection to 64 signs, and the Hamming radius that holds nearly all true neighbours of the sample."""

    limit: float
    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        signs = (self._longer(vectors) - self.mean) @ self.rotation > 0
        return np.packbits(signs, axis=1)

    def _longer(self, vectors: np.ndarray) -> np.ndarray:
        """One more component gives all vectors the same length, so that nearness is the largest inner product."""
        rest = np.maximum(self.limit**2 - (vectors**2).sum(axis=1, keepdims=True), 0)
        return np.hstack([vectors, np.sqrt(rest)])


def fit_codes(sample: np.ndarray, limit: float, k: int = 20, rounds: int = 40, recall: float = 0.98, seed: int = 7) -> BinaryCodes:
    """Learn codes from a sample; the radius is where ``recall`` of the sample's own ``k`` nearest lie."""
    rng = np.random.default_rng(seed)
    codes = BinaryCodes(limit, np.zeros(1), np.zeros(1), 64)
    x = codes._longer(sample)
    codes.mean = x.mean(axis=0)
    x = x - codes.mean
    _, vectors = np.linalg.eigh(x.T @ x)
    top = vectors[:, ::-1][:, :64]
    bits = top.shape[1]
    turn = np.linalg.qr(rng.standard_normal((bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(x @ top @ turn).T @ (x @ top))
        turn = (left @ right).T
    codes.rotation = np.zeros((x.shape[1], 64))
    codes.rotation[:, :bits] = top @ turn
    asked = sample[:: max(1, len(sample) // 500)]
    near = np.argsort(-(asked @ sample.T), axis=1)[:, : k + 1]
    own, rest = codes.encode(asked), codes.encode(sample)
    apart = np.bitwise_count(own[:, None, :] ^ rest[near]).sum(axis=2, dtype=int)
    codes.radius = int(np.quantile(apart, recall, method="higher"))
    return codes


class Shard:
    """Codes of some rows with an index of each substring."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: BinaryCodes):
        self.ids, self.vectors = ids, vectors
        self.codes = codes.encode(vectors)
        self.words = self.codes.view(np.uint64).ravel()
        self.model, self.reach = codes, codes.radius // SUBSTRINGS
        self.buckets = []
        for j in range(SUBSTRINGS):
            order = np.argsort(self.codes[:, j], kind="stable")
            self.buckets.append(np.split(order, np.searchsorted(self.codes[order, j], np.arange(1, 256))))
        self.probed: dict[tuple[int, int], np.ndarray] = {}

    def probe(self, j: int, value: int) -> np.ndarray:
        """Rows whose substring ``j`` is near ``value``."""
        if (j, value) not in self.probed:
            near = np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8) ^ np.uint8(value)) <= self.reach)
            self.probed[j, value] = np.concatenate([self.buckets[j][v] for v in near])
        return self.probed[j, value]

    def search(self, query: int, vector: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` of all rows within the radius but ``query`` itself; ties go to smaller ids.

        Where the radius holds fewer than ``k``, it grows to hold the whole shard.
        """
        seen = np.zeros(len(self.ids), dtype=bool)
        for j, value in enumerate(code.tolist()):
            seen[self.probe(j, value)] = True
        rows = np.flatnonzero(seen)
        rows = rows[np.bitwise_count(self.words[rows] ^ code.view(np.uint64)[0]) <= self.model.radius]
        rows = rows[self.ids[rows] != query]
        if len(rows) < k:
            rows = np.flatnonzero(self.ids != query)
        rough = self.vectors[rows] @ vector
        if len(rows) > k:  # equal vectors may differ in the last digits here, so ties stay in until scored alike
            rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-9 * (1 + np.abs(rough).max())]
        exact = (self.vectors[rows] * vector).sum(axis=1)
        order = np.lexsort((self.ids[rows], -exact))[:k]
        return self.ids[rows[order]], exact[order]


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0)


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", sample_rows: int = 8000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``k`` nearest by inner product, its own id left out.

    Codes are learned from at most ``sample_rows`` rows; every row is indexed. Vectors that are null, zero, of another
    length than most, or hold null or non-finite components take no part, nor do null ids; repeated rows count once. A query finds
    fewer than ``k`` rows only where there are no more. No usable row gives an empty table.
    """

    def clean(df: DataFrame) -> DataFrame:
        chosen = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        return chosen.where(F.col("id").isNotNull() & usable(F.col("v"))).distinct()

    base, asked = clean(rows), clean(queries)
    empty = "query_id long, rank int, id long, score double"
    lengths = base.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).alias("most"))
    common = lengths.orderBy(F.desc("n"), F.desc("d")).first()
    if common is None:
        return rows.sparkSession.createDataFrame([], empty)
    base, asked = base.where(F.size("v") == common.d), asked.where(F.size("v") == common.d)
    share = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(-(-common.n // sample_rows))) == 0
    sample = np.array([r.v for r in base.where(share).select("v").limit(sample_rows).collect()] or [base.first().v])
    codes = fit_codes(sample, common.most, k)
    shards, blocks = common.n // SHARD_ROWS + 1, asked.count() // BLOCK_QUERIES + 1
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = base.withColumn("shard", dealt(shards)).withColumn("block", every(blocks))
    right = asked.withColumn("block", dealt(blocks)).withColumn("shard", every(shards))

    def search(own: pa.Table, questions: pa.Table) -> pa.Table:
        matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(own) and len(questions):
            shard = Shard(own["id"].to_numpy(), matrix(own), codes)
            vectors = matrix(questions)
            for query, vector, code in zip(questions["id"].to_pylist(), vectors, codes.encode(vectors)):
                found, score = shard.search(query, vector, code, k)
                out.append((np.full(len(found), query), found, score))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))

    part = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return part.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(rows, rows.where(F.col("vec_id") % 20 == 0)).withColumnRenamed("id", "vec_id")


ship_by_value(__name__)
