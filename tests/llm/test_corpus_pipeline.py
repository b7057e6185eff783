"""The pipeline as a whole on odd rows; its language stage keeps texts in the languages of the labelled ones and no others."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, known_language, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

FOREIGN = {
    -1: "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
    -2: "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di coscienza e devono agire gli uni verso gli altri in spirito di fratellanza.",
    -3: "xqzj wvkp qqzx jjwk zxcv bnmq wrtp lkjh gfds qwrt zxcvb mnbq",
    -4: "12345 !?",
}
SHORT = {-11: "And the.", -12: "Der", -13: "Para los", -14: "is"}


def test_only_known_languages_pass(spark, tables):
    folder = str(tables / "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    long_german = docs.where("lang = 'de' and n_chars > 500").orderBy("doc_id").first()
    added = [(i, t, None, "web", len(t)) for i, t in (FOREIGN | SHORT).items()] + [(-21, long_german.text, "en", "web", long_german.n_chars)]
    got = {r.doc_id: r.lang for r in known_language(spark, docs.union(spark.createDataFrame(added, COLUMNS)), folder).collect()}
    assert not got.keys() & FOREIGN.keys()
    assert got.keys() >= SHORT.keys()
    assert got[-21] == "de"
    written = docs.where(F.col("text").rlike("[a-z]")).count()
    assert sum(i > -1 for i in got) >= 0.999 * written


def test_all_texts_pass_if_none_is_labelled(spark):
    rows = [(1, "the dog", None, "web", 7), (2, None, None, "web", 0)]
    assert known_language(spark, spark.createDataFrame(rows, COLUMNS), "").count() == 2


def test_whole_run_on_odd_rows(spark, tables, tmp_path):
    folder = str(tables / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"score": F.lit("kept"), "found": F.col("doc_id")})
    one = docs.where("lang = 'en' and n_chars > 500").orderBy("doc_id").first()
    # The address is made up for this test.
    added = [
        (-1, None, "en", "web", None, "kept", -1),
        (-2, "", None, None, 0, "kept", -2),
        (-3, one.text, "en", one.source, one.n_chars, "kept", -3),
        (-4, "the time and the place are what people remember of it, " * 20_000 + "x (at) a" + ".b" * 5_000, None, None, 0, "kept", -4),
    ]
    docs.union(spark.createDataFrame(added, docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in STAGES[:-1]:
        after = stage(spark, kept, str(tmp_path))
        assert after.columns == docs.columns, name
    got = run(spark, str(tmp_path)).collect()
    assert got and all(r.score == "kept" and r.found == r.doc_id for r in got)
    ids = {r.doc_id for r in got}
    assert not {-1, -2, one.doc_id} & ids
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert run(spark, f"{tmp_path}/none").collect() == []
