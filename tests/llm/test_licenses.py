"""Licence passages: wrapped, changed and embedded ones are found, ordinary text is not."""

from __future__ import annotations

from fleetline.llm.contamination import words_of
from fleetline.llm.license_sections import SECTIONS
from fleetline.llm.license_templates import TEMPLATES
from fleetline.llm.licenses import TemplateIndex, document_licenses, scan_licenses


def dice(a, b):
    a, b = (set(zip(w, w[1:])) for w in (words_of(a), words_of(b)))
    return 2 * len(a & b) / (len(a) + len(b))


def test_every_template_finds_itself():
    index = TemplateIndex(TEMPLATES, 0.8)
    for name, text in TEMPLATES:
        found = index.scan("some words before " + text.upper().replace(" ", " \n* ") + " and after")
        assert [(f["license"], f["start"], f["score"]) for f in found] == [(name, 3, 1.0)], name


def test_changed_texts_score_as_a_whole_comparison():
    index = TemplateIndex(TEMPLATES, 0.8)
    text = dict(TEMPLATES[:1])["MIT"]
    words = text.split()
    words[20], words[60] = "changed", "twice"
    changed = " ".join(words)
    found = index.scan(f"Copyright (c) 2020 A. Person. {changed}")
    assert found[0]["license"] == "MIT" and abs(found[0]["score"] - dice(changed, text)) < 0.02
    assert index.scan(" ".join(words[::2])) == []


def best_window(text, template, threshold=0.8):
    """The highest coefficient of any passage up to the length at which a template can reach the threshold."""
    words, grams = words_of(text), set(zip(words_of(template), words_of(template)[1:]))
    best, most = 0.0, int((len(words_of(template)) - 1) * (2 - threshold) / threshold + 1e-9)
    for start in range(len(words) - 1):
        seen = set()
        for end in range(start + 1, min(start + most, len(words) - 1) + 1):
            seen.add((words[end - 1], words[end]))
            best = max(best, 2 * len(seen & grams) / (len(seen) + len(grams)))
    return best


def test_words_left_out_or_added():
    index, code = TemplateIndex(TEMPLATES, 0.8), " import os def main return os name " * 30
    for name in ("MIT", "ISC", "BSD-3-Clause"):
        template = dict(reversed(TEMPLATES))[name]
        words = template.split()
        n = len(words)
        for share in (0.1, 0.25, 0.3, 0.5):
            block = int(n * share)
            added = [f"extra{i}" for i in range(block)]
            for changed in (words[: n // 3] + words[n // 3 + block :], words[: n // 2] + added + words[n // 2 :]):
                text = "Copyright 2020 A. Person " + " ".join(changed) + code
                best = best_window(text, template)
                alone = TemplateIndex([(name, template)], 0.8).scan(text)
                assert [f["score"] for f in alone] == ([best] if best >= 0.8 else []), (name, share)
                if best >= 0.8:
                    assert max(index.scan(text), key=lambda f: f["score"])["score"] >= best


def test_sections_of_long_licences_are_found_without_their_title():
    index = TemplateIndex(TEMPLATES, 0.8)
    for name in dict(SECTIONS):
        sections = [text for key, text in SECTIONS if key == name]
        # headings and numbers left out, as where the terms are quoted
        text = "These terms apply. " + " and further ".join(s.partition(". ")[2] for s in sections)
        found = index.scan(text)
        assert {f["license"] for f in found} == {name} and len(found) == len(sections), name


def test_documents(spark, tables):
    folder = str(tables / "sf0.01")
    notices = {"Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "GNU General Public License, version 3.": "GPL-3.0"}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = document_licenses(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        assert {x.license for x in r.licenses} - {"LicenseRef-all-rights-reserved"} == {v for k, v in notices.items() if k in texts[r.doc_id]}


def test_odd_rows(spark):
    notice = "Released under the MIT License."
    rows = [(1, None, 1), (1, "", 1), (2, notice, 1), (2, notice, 1), (None, "word " * 100_000 + notice, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses int")
    got = scan_licenses(docs).collect()
    assert sorted((r.doc_id or 0, len(r.licenses)) for r in got) == [(0, 1), (1, 0), (1, 0), (2, 1), (2, 1)]
    assert scan_licenses(docs.limit(0)).collect() == []
    assert all(r.licenses == [] for r in scan_licenses(docs, templates=[]).collect())
