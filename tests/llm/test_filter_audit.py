"""Every order of the filters equals running them one after another over all documents."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from fleetline.llm.filter_audit import document_filter_audit, text_filters
from fleetline.storage import new_job_dir

NUMBERS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", text) if w]
    capitals = sum("A" <= c <= "Z" for c in text)
    tests = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": 100 * capitals > 2 * len(text), "D": bool(set("#$%&*|") & set(text))}
    return {f for f, failed in tests.items() if failed}


def by_hand(docs, labels):
    least = {}
    for r in docs:
        least[r.text or ""] = min(r.doc_id, least.get(r.text or "", r.doc_id))
    failed = {r.doc_id: failures(r.text) | ({"E"} if least[r.text or ""] < r.doc_id else set()) for r in docs}
    out = {}
    for part in {r.source or "" for r in docs}:
        own = [r.doc_id for r in docs if (r.source or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failed[i]}
                redundant = sum(f in failed[i] for i in own) - len(gone)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                left -= gone
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), redundant, sum(failed[i] == {f} for i in own), *lost, f]
        for key in out:
            if key[0] == part:
                out[key][-1] = shapley[out[key][-1]]
    return out


def result(df):
    return {(r.part, r.filter_order, r.step): [r[n] for n in NUMBERS] for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, tables, scale):
    folder = str(tables / scale)
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert result(document_filter_audit(spark, folder)) == by_hand(spark.read.parquet(f"{folder}/documents.parquet").collect(), labels)


def test_smaller_ids_that_arrive_later_take_marks_back(spark, tmp_path):
    texts = ["alpha beta", "Gamma $", "word " * 300, None, ""]
    rows = [(100 - i, texts[i % 5], "ab"[i % 2] if i % 7 else None, i) for i in range(60)]
    spark.createDataFrame([(i, i % 2, i % 3 % 2) for i in range(41, 80)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    job = new_job_dir(spark, "test-audit")
    for part in range(0, 60, 20):
        docs = spark.createDataFrame(rows[part : part + 20], "doc_id long, text string, source string, mask int")
        docs.coalesce(2).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
        got = result(document_filter_audit(spark, str(tmp_path), max_files=1, job_dir=job))
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{tmp_path}/labels.parquet").collect()}
    assert got == by_hand(spark.read.parquet(f"{tmp_path}/documents.parquet").collect(), labels)
    spark.createDataFrame([], docs.schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/none/labels.parquet")
    assert document_filter_audit(spark, f"{tmp_path}/none").collect() == []


def test_very_long_text(spark):
    text = "Word, word. " * 300_000
    row = spark.createDataFrame([(text,)], "text string").select(*[c.alias(n) for n, c in text_filters(F.col("text")).items()]).first()
    assert {n for n, failed in row.asDict().items() if failed} == failures(text)
