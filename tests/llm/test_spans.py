"""Secrets and personal data against the patterns' plain meaning. All values here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetline.llm.pii import document_personal_data, fit_spans, mask_personal_data, propose
from fleetline.llm.secrets import document_secrets, scan_secrets
from fleetline.llm.spans import running_total


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def digits(m):
    return re.sub("[^0-9]", "", m)


SECRETS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]
PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
]


def by_hand(text, rules):
    found = sorted((m.start(), k, m.end()) for k, (_, p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m))
    names = ",".join(f"{rules[k][0]}:{a}:{b}" for a, k, b in found)
    return [sum(k == i for _, k, _ in found) for i in range(len(rules))], hashlib.sha256(names.encode()).hexdigest(), names


def noisy(seed, parts, n=300):
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(n)]


SECRET_PARTS = ["password", "Token", "API_KEY", "apikey", "secret", "=", ": ", "'", '"', " ", "  ", "abc", "deadbeef0123", "0a1b2c3d4e5f", "AKIA", "ABCDEF1234", "Z", "\n", "é🙂", ".", "x/y+z", "passwd"]
PERSONAL_PARTS = ["a.b", "joe", "@", "@", "mail", ".com", ".", "-", "+", "+1", "(", ")", " ", " ", "4111 1111 1111 1111", "4111-1111", "49927398716", "192", ".168", ".0.1", "256.1", "555", "0", "7", "12", "é🙂", "_", "%", "\n", "10.0.0.1"]


def run(spark, tmp_path, query, rules, texts):
    folder = str(tmp_path)
    rows = [(i, t, f"src{i % 3}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    got = query(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        counts, digest, names = by_hand(texts[r.doc_id], rules)
        assert ([r[f"n_{k[0]}"] for k in rules], r.base_sha256) == (counts, digest), (texts[r.doc_id], names, r.spans)
        assert set(names.split(",")) - {""} <= set(r.spans.split(","))


@pytest.mark.parametrize("query, rules, parts", [(document_secrets, SECRETS, SECRET_PARTS), (document_personal_data, PERSONAL, PERSONAL_PARTS)])
def test_noise(spark, tmp_path, query, rules, parts):
    many = " ".join(["joe@mail.com token=abcdef12 4111111111111111 +1 555 123 4567;"] * 700)
    run(spark, tmp_path, query, rules, [None, "", many, "1" * 30_000, "a" * 30_000, "1 " * 20_000, "x (at) a" + ".b" * 200_000, *noisy(1, parts)])


@pytest.mark.parametrize("query, rules", [(document_secrets, SECRETS), (document_personal_data, PERSONAL)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents(spark, tables, query, rules, scale):
    folder = str(tables / scale)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = query(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        counts, digest, _ = by_hand(texts[r.doc_id], rules)
        assert ([r[f"n_{k[0]}"] for k in rules], r.base_sha256) == (counts, digest)


def test_running_total(spark):
    values = [[], [5], list(range(256)), list(range(1000))]
    got = spark.createDataFrame([(v,) for v in values], "v array<int>").select(running_total(F.col("v"))).collect()
    assert [r[0] for r in got] == [[sum(v[:i]) for i in range(len(v))] for v in values]


def test_ownership_separates_examples(spark):
    live, shared = "Zk3" + "aB7x" * 9, "Qq1" + "cD9y" * 9
    rows = [(1, f"{live} password=hunter22", "r1", "ann", 0)] * 2 + [(i, f"see {shared} token: example1", f"r{i}", f"o{i}", 0) for i in range(2, 6)] + [(None, None, None, None, None)]
    got = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, repo string, owner string, value int")).collect()
    found = [(r.doc_id, [(s.kind, s.live, s.repos, s.owners) for s in r.found]) for r in got]
    assert found.count((1, [(3, True, 1, 1), (0, True, 1, 1)])) == 2
    assert all((i, [(0, False, 4, 4)]) in found for i in range(2, 6)) and (None, []) in found
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string, repo string, owner string")).collect() == []


def test_mask(spark):
    rows = [(1, "Mail joe@a.com, 🙂 call +1 555 123 4567.", "k"), (2, None, "k"), (3, "nothing", "k"), (4, "x@1.2.3.4 end", "k"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {1: "Mail <EMAIL>, 🙂 call <PHONE>.", 2: None, 3: "nothing", 4: "<EMAIL> end", 5: ""}
    assert mask_personal_data(docs.limit(0)).collect() == []


def test_votes_weigh_loose_spans(spark):
    strict = [(i, f"phone: +1 555 123 {1000 + i} or mail joe{i}@a.com") for i in range(200)]
    loose = [(1000 + i, f"call us: 555 123 {4000 + i}") for i in range(40)] + [(2000 + i, f"order invoice 055 123 {4000 + i}") for i in range(40)]
    docs = spark.createDataFrame(strict + loose, "doc_id long, text string")
    model = fit_spans(docs)
    assert set(model.reliability) == {"pattern", "gazetteer", "context"} and all(0 <= r <= 1 for r in model.reliability.values())
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[1000] == "call us: <PHONE>"
    assert masked[2000] == "order invoice 055 123 4000"


def test_values_copied_widely_by_one_owner_are_examples(spark):
    # Both keys are made up for this test.
    few, many = "Zk3" + "aB7x" * 9, "Qq1" + "cD9y" * 9
    rows = [(i, f"see {many}" + f" and {few}" * (i < 3), f"r{i}", "ann") for i in range(20)]
    got = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, repo string, owner string")).collect()
    assert {r.doc_id: [(s.live, s.repos, s.owners) for s in r.found] for r in got} == {i: [(True, 3, 1)] * (i < 3) for i in range(20)}


#: Made-up lines with a loose span each, and whether it is personal data.
LABELLED = [
    ("Reach Anna at anna.k (at) mail (dot) com", True), ("write to peter (at) web.de please", True), ("contact: maria (at) post (dot) fr", True), ("mail me, joe (at) home (dot) net", True),
    ("call Tom, 212 555 7788", True), ("phone (415) 555-2671", True), ("tel. 646-555-9012, Laura", True), ("my mobile: 303 555 1188", True),
    ("meet (at) noon.", False), ("released v2 (at) build.77x", False), ("look (at) page.two", False), ("version 100 200 3000", False),
    ("order 012 555 7788 shipped", False), ("invoice 055-123-4567", False), ("isbn 178 555 7788", False), ("part no 100-555-2671", False), ("ticket 101 555 9012", False),
]


def test_labelers_are_more_precise_than_patterns(spark):
    rows = [(i, text) for i, (text, _) in enumerate(LABELLED * 5)] + [(1000 + i, f"mail joe{i}@a.com or call +1 555 123 {1000 + i}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    proposed = {r.doc_id for r in docs.select("doc_id", propose(F.col("text")).alias("s")).where("size(s) > 0").collect()}
    kept = {r.doc_id for r in mask_personal_data(docs).where("text rlike '<(EMAIL|PHONE)>'").collect()}
    truth = {i for i, (_, personal) in enumerate(LABELLED) if personal}
    own = lambda ids: {i for i in ids if i < len(LABELLED)}
    assert truth <= own(proposed)
    assert len(own(kept) & truth) >= len(truth) - 1
    assert len(own(kept) - truth) <= 1 < len(own(proposed) - truth) / 3
