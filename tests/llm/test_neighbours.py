"""Recall and scores against exact search."""

from __future__ import annotations

import numpy as np
import pytest

import fleetline.llm.neighbours as neighbours
from fleetline.llm.neighbours import embedding_neighbours, nearest


def exact(vectors, query, k):
    scores = {i: float(np.dot(v, vectors[query])) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:k], scores


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_recall(spark, tables, monkeypatch, scale):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 600)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    folder = str(tables / scale)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.array(r.embedding, dtype=float) for r in rows if r.embedding and None not in r.embedding}
    vectors = {i: v for i, v in vectors.items() if np.isfinite(v).all() and v.any()}
    found = {}
    for r in embedding_neighbours(spark, folder).collect():
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == {i for i in vectors if i % 20 == 0}
    hits = 0
    for query, own in found.items():
        own.sort(key=lambda r: r["rank"])
        want, scores = exact(vectors, query, 20)
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(want))
    assert hits / (20 * len(found)) > 0.95


def test_lengths_matter_and_ties_go_to_small_ids(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.standard_normal(8) * rng.uniform(0.1, 5) for i in range(400)}
    vectors |= {i: np.full(8, 9.0) for i in range(500, 900)}
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in vectors.items()], "vec_id long, embedding array<double>, v string")
    got = nearest(rows, rows.where("vec_id in (3, 600)"), k=10).collect()
    assert [r.id for r in sorted((r for r in got if r.query_id == 600), key=lambda r: r["rank"])] == list(range(500, 510))
    assert len({r.id for r in got if r.query_id == 3} & set(exact(vectors, 3, 10)[0])) >= 9


def test_odd_rows(spark):
    one = [1.0, 0.0]
    rows = [(1, one), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [1.0]), (None, one), (8, [])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(docs, docs).collect()
    assert sorted((r.query_id, r["rank"], r.id, r.score) for r in got) == [(1, 1, 2, 0.5), (2, 1, 1, 0.5)]
    assert nearest(docs.where("vec_id > 2 and vec_id < 7"), docs).collect() == []
    assert nearest(docs, docs.limit(0)).collect() == []


def test_repeated_rows_push_nothing_out(spark):
    rng = np.random.default_rng(8)
    vectors = {i: rng.standard_normal(16) for i in range(300)}
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] * 3, "vec_id long, embedding array<double>")
    got = nearest(rows, rows.where("vec_id % 50 = 0")).collect()
    for query in range(0, 300, 50):
        own = [r.id for r in sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])]
        assert len(own) == len(set(own)) == 20
        assert len(set(own) & set(exact(vectors, query, 20)[0])) >= 18
