"""Verbatim benchmark passages, against a search window by window."""

from __future__ import annotations

import hashlib
import random
import re

import fleetline.llm.contamination as contamination
from fleetline.llm.contamination import document_contamination, find_benchmark_text, remove_contaminated


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def by_hand(text, items, window=13):
    own = words(text)
    hit, found = set(), set()
    for item, body in items:
        theirs = words(body)
        width = min(window, len(theirs))
        grams = {tuple(theirs[i : i + width]) for i in range(len(theirs) - width + 1)} if theirs else set()
        for i in range(len(own) - width + 1 if width else 0):
            if tuple(own[i : i + width]) in grams:
                hit.update(range(i, i + width))
                found.add(str(item))
    names = ",".join(sorted(found - {"None"}))
    return len(own), len(hit), len(found - {"None"}), hashlib.sha256(names.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(own)


def check(spark, docs, items):
    got = contamination.contamination(find_benchmark_text(spark.createDataFrame(docs, "doc_id long, text string, found int"), spark.createDataFrame(items, "item_id long, text string"))).collect()
    want = sorted((d or -1, *by_hand(t, items)) for d, t in [r[:2] for r in docs])
    assert sorted((r.doc_id or -1, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got) == want


def made_up(seed):
    rng = random.Random(seed)
    pool = ["a", "b", "C", "é", "x1", "Ünd"]
    say = lambda n: " ".join(rng.choice(pool) + rng.choice(["", ",", "-"]) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([13, 14, 30, 60, 5, 4, 20])] + [(2, say(15)), (7, None), (8, "..."), (None, say(13))]
    docs = [(i, say(rng.randrange(0, 60)) + " " + " ".join(words(rng.choice(items)[1])).upper() + " " + say(9), 0) for i in range(60)]
    return docs + [(1, docs[0][1], 0), (None, docs[3][1], 0), (99, None, 0), (98, "", 0)], items


def test_against_window_search(spark):
    for seed in range(3):
        check(spark, *made_up(seed))


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 300)
    check(spark, *made_up(7))


def test_documents(spark, tables):
    for scale in ("sf0.001", "odd"):
        folder = str(tables / scale)
        items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        got = document_contamination(spark, folder).collect()
        assert len(got) == len(texts)
        for r in got[:300]:
            assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == by_hand(texts[r.doc_id], items)


def test_longest_match_and_removal(spark):
    item = " ".join(f"w{i}" for i in range(40))
    part = " ".join(f"w{i}" for i in range(5, 35))
    docs = spark.createDataFrame([(1, f"x {part} y", "k"), (2, "x " * 1000 + part, "k"), (3, None, "k")], "doc_id long, text string, spans string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.found for r in find_benchmark_text(docs, items).collect()}
    assert found[1].longest == 30 and [tuple(s) for s in found[1].spans] == [(1, 31)]
    kept = remove_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert remove_contaminated(docs, items.limit(0)).count() == 3
    assert remove_contaminated(docs.limit(0), items).count() == 0
