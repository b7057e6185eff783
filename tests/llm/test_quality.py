"""Held-out accuracy of the quality classifier, and rows without text or label."""

from __future__ import annotations

import numpy as np

from fleetline.llm.quality import document_quality, fit_quality, score_quality, with_statistics


def test_held_out_accuracy(spark, tables):
    folder = str(tables / "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = document_quality(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    unseen = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert len(unseen) > 500
    assert sum(r.predicted == labels[r.doc_id] for r in unseen) / len(unseen) > 0.97


def test_scores_are_density_ratios(spark):
    rng = np.random.default_rng(1)
    say = lambda q: " ".join(rng.choice(["ab", "cde", "f", "GH"] if q else ["X!!", "|", "9$", "ab"], 40))
    rows = [(i, say(i % 2), i % 2) for i in range(200)]
    measured = with_statistics(spark.createDataFrame(rows, "doc_id long, text string, quality int")).cache()
    x = {r.doc_id: np.array(r.x) for r in measured.collect()}
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    model = fit_quality(measured.join(labels, "doc_id"))
    logs = []
    for c in (0, 1):
        z = (np.array([x[i] for i in range(200) if i % 2 == c]) - model.centre) / model.scale
        cov = np.cov(z.T, bias=True)
        cov = 0.9 * cov + 0.1 * np.diag(np.diag(cov)) + 0.02 * np.eye(len(cov))
        apart = (np.array([x[i] for i in range(200)]) - model.centre) / model.scale - z.mean(axis=0)
        logs.append(-0.5 * np.linalg.slogdet(cov)[1] - 0.5 * np.einsum("ij,jk,ik->i", apart, np.linalg.inv(cov), apart))
    want = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))
    got = {r.doc_id: r.score for r in score_quality(measured, model).collect()}
    assert np.allclose([got[i] for i in range(200)], want, atol=1e-6)


def test_odd_rows(spark):
    rows = [(1, None, 1), (1, "", 0), (None, "a b", None), (2, "good text", 7), (2, "good text", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    measured = with_statistics(docs)
    for labelled in (docs.limit(0), docs.where("quality = 1"), docs.where("quality in (0, 1)")):
        model = fit_quality(with_statistics(labelled.where("doc_id is not null")).crossJoin(labelled.select("quality").limit(1)))
        got = score_quality(measured, model).collect()
        assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert score_quality(measured.limit(0), model).collect() == []
