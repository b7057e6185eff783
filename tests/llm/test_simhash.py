"""Fingerprints, links and groups against all-pairs comparison."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

import fleetline.llm.simhash as simhash
from fleetline.llm.components import connected_components
from fleetline.llm.simhash import document_near_duplicates, fingerprint, keep_representatives, link_fingerprints, near_duplicates


def by_hand(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint():
    for text in [None, "", " \n", "One", "a b c", "a b c d", "A b c d e\x0bF g h É", "x y " * 500]:
        assert fingerprint(text, 4) == by_hand(text)


def test_documents(spark, tables):
    for scale in ("sf0.001", "odd"):
        folder = str(tables / scale)
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        codes = {d: by_hand(t) for d, t in texts.items()}
        ids = sorted(codes)
        links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if (codes[a] ^ codes[b]).bit_count() <= 4]
        want = groups(links, ids)
        got = document_near_duplicates(spark, folder).collect()
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {d: (f"{codes[d]:016x}", want[d]) for d in ids}
        assert len(got) == len(ids)


@pytest.mark.parametrize("rows", [4096, 16])
def test_links_hold_all_components(spark, monkeypatch, rows):
    monkeypatch.setattr(simhash, "TILE_ROWS", rows)
    rng = random.Random(3)
    codes = {rng.getrandbits(64) for _ in range(300)} | {0, 2**64 - 1}
    for seed in list(codes)[:40]:  # chains of near codes, some far from their start
        for _ in range(25):
            for _ in range(rng.randrange(1, 5)):
                seed ^= 1 << rng.randrange(64)
            codes.add(seed)
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    ordered = sorted(codes)
    want = groups([(signed(a), signed(b)) for i, a in enumerate(ordered) for b in ordered[i + 1 :] if (a ^ b).bit_count() <= 4], [signed(c) for c in codes])
    found = connected_components(link_fingerprints(spark.createDataFrame([(signed(c),) for c in codes], "fp long"), 4))
    got = {r.node: r.root for r in found.collect()}
    assert {c: got.get(c, c) for c in want} == want


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(5, 5), (100, 70), (70, 100), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.root) for r in got) == [(i, 0) for i in range(61)] + [(70, 70), (100, 70)]
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_odd_rows(spark):
    rows = [(3, "a b c d e", 1), (2, "A b c d e", 1), (2, "A b c d e", 1), (None, "a b c d e", 1), (7, None, 1), (9, "", 1), (None, "only this one here", 1)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp int")).collect()
    assert sorted(((r.doc_id or 0), r.component_id or 0) for r in got) == [(0, 0), (0, 2), (2, 2), (2, 2), (3, 2), (7, 7), (9, 7)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b c d e", "x"), (2, "A b c d e", "y"), (2, "A b c d e", "z"), (4, "something else here now", None), (None, "lone text", "k"), (None, "lone text", "k"), (7, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = keep_representatives(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "lone text"), (2, "A b c d e"), (4, "something else here now"), (7, "")]
    assert keep_representatives(docs.limit(0)).collect() == []
