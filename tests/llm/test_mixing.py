"""Budgets over trees worked by hand, and what leaves give against their budgets."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from fleetline.llm.mixing import budget, document_mixture, mix, word_count


def test_budget_follows_weights():
    room = {("a", "x"): 100.0, ("a", "y"): 100.0, ("b", "x"): 100.0}
    assert budget(room, [{"a": 3.0, "b": 1.0}, 1.0], 80) == {("a", "x"): 30, ("a", "y"): 30, ("b", "x"): 20}


def test_shortage_goes_to_siblings_first():
    room = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "x"): 100.0}
    assert budget(room, [1.0, 1.0], 100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 50}
    room["a", "y"] = 20.0
    assert budget(room, [1.0, 1.0], 100) == {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 70}
    assert budget(room, [1.0, 1.0], 1000) == room


def test_zero_and_missing_weights():
    room = {("a",): 10.0, ("b",): 10.0, (None,): 10.0}
    assert budget(room, [{"a": 1.0, None: 0.5}], 6) == {("a",): 3, ("b",): 1.5, (None,): 1.5}
    assert budget(room, [{"a": 1.0}], 60) == {("a",): 10, ("b",): 0, (None,): 0}
    assert budget({}, [1.0], 5) == {}


def test_leaves_take_prefixes_of_epochs(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3500, "big").otherwise("small").alias("source"), F.lit("a b c").alias("text"), F.lit(1).alias("epochs"))
    args = ([F.col("source")], [{"big": 0.5, "small": 0.5}], word_count(F.col("text")))
    rows = mix(docs, *args, total=9000).collect()
    taken = Counter()
    for r in rows:
        taken[r.source] += r.epochs * r.n_tokens
    assert 4498 <= taken["big"] <= 4500 and taken["small"] == 4500
    assert {r.epochs for r in rows if r.source == "small"} == {3} and {r.epochs for r in rows if r.source == "big"} == {1}
    assert {r.doc_id for r in rows} == {r.doc_id for r in mix(docs.repartition(7), *args, total=9000).collect()}
    less = {r.doc_id for r in mix(docs, *args, total=6000).collect() if r.source == "big"}
    assert less < {r.doc_id for r in rows if r.source == "big"}


def test_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/sf0.01/documents.parquet")
    rows = document_mixture(spark, f"{tables}/sf0.01").collect()
    assert len({r.doc_id for r in rows}) == len(rows) and all(1 <= r.epochs <= 4 for r in rows)
    leaf = [F.length("text") >= 4000, "lang", "source"]
    held = docs.groupBy(*leaf).agg(F.sum(word_count(F.col("text"))).alias("n"), F.max(word_count(F.col("text"))).alias("row")).collect()
    total = sum(r.n for r in held)
    # each leaf may stop short of its budget by less than one of its rows
    assert total - sum(r.row for r in held) < sum(r.epochs * r.n_tokens for r in rows) <= total


def test_odd_rows(spark):
    rows = [(1, None, "s"), (2, "", "s"), (3, "a b", None), (3, "a b", None), (None, "a b c", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix(docs, [F.col("source")], [1.0], word_count(F.col("text")), max_epochs=1)
    assert sorted((r.doc_id or 0, r.n_tokens, r.epochs) for r in got.collect()) == [(0, 3, 1), (3, 2, 1), (3, 2, 1)]
    assert mix(docs.limit(0), [F.col("source")], [1.0], word_count(F.col("text"))).collect() == []


def test_a_leaf_that_gets_everything_gives_every_row(spark):
    rows = spark.createDataFrame([(i, "one two three " * 9) for i in range(3)], "doc_id long, text string")
    assert mix(rows, [F.lit("only")], [0.05], word_count(F.col("text"))).count() == 3
