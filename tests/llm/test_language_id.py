"""Held-out accuracy, and texts without a language."""

from __future__ import annotations

from collections import Counter
from math import exp, log

from fleetline.llm.language_id import BUCKETS, document_languages, fit_languages, identify, ngram_buckets


def test_held_out_accuracy(spark, tables):
    folder = str(tables / "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in document_languages(spark, folder).collect()]
    assert len(rows) == len(truth)
    unseen = [r for r in rows if r.held_out]
    assert len(unseen) > 200
    assert sum(r.lang_pred == truth[r.doc_id] for r in unseen) / len(unseen) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    text = {"en": "the cat and the dog", "es": "el perro y la niña"}
    rows = [(i, lang, t, 5) for i, (lang, t) in enumerate(text.items())] * 2 + [(8, None, "the dog", 5), (9, "en", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, score int")
    model = fit_languages(docs)
    assert model.languages == ["en", "es"]
    asked = [(1, None), (2, ""), (3, "123 !?"), (4, "THE DOG"), (4, "THE DOG"), (5, "la niña " * 200_000), (None, "el perro"), (6, "½ ² ①")]
    got = {(r.doc_id, r.lang_pred) for r in identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert got == {(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "es"), (None, "es"), (6, "und")}
    assert identify(docs, model).columns == ["doc_id", "lang", "text", "lang_pred", "score"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    model = fit_languages(none)
    assert identify(none, model).collect() == []
    assert identify(spark.createDataFrame([(1, "abc")], "doc_id long, text string"), model).first().lang_pred == "und"


def test_predictions_follow_the_plain_formula(spark):
    rows = [("en", "the cat sat on the mat, and the dog ran"), ("en", "this is that"), ("es", "el perro y la niña"), ("de", "der Hund und die Katze")]
    asked = ["the niña", "Katze", "el dog", "x", "und the perro die la mat"]

    def grams(text):
        two, three, _ = ngram_buckets([text])
        return [b for b in [*two.tolist(), *three.tolist()] if b < BUCKETS]

    counts = {lang: Counter() for lang, _ in rows}
    for lang, text in rows:
        counts[lang].update(grams(text))

    def posterior(text):
        logs = {}
        for lang, seen in counts.items():
            total = sum(seen.values()) + 0.5 * BUCKETS
            logs[lang] = log(sum(r[0] == lang for r in rows) / len(rows)) + sum(log((seen[g] + 0.5) / total) for g in grams(text))
        best = max(logs, key=logs.get)
        return best, 1 / sum(exp(v - logs[best]) for v in logs.values())

    model = fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    for text, lang, score, _ in zip(asked, *model.predict(asked)):
        assert (lang, round(score, 4)) == (posterior(text)[0], round(posterior(text)[1], 4))
