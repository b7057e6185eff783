"""How text filters interact: what each removes, in every order in which they could run.

Documents arrive as a stream of files. Its state holds, for every text, how many documents have it and the smallest id
among them, which is the original; all others are copies. Counters per part of the corpus hold how many documents fail
which set of filters. When a smaller id of a known text arrives, the earlier original becomes a copy: what it had
added to the counters is taken back. From the counters, which are few, follow the outcomes of all orders.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetline.storage import new_job_dir
from fleetline.streaming.landed import line_stream

_BY = ["part", "good", "toxic"]
_TEXTS = "text string, mask int, part string, good boolean, toxic boolean, docs long, first struct<unnamed:boolean,id:{id}>, epoch long"
_COUNTERS = "mask int, part string, good boolean, toxic boolean, docs long, epoch long"


def _contribution(texts: DataFrame, copy: int, sign: int) -> DataFrame:
    """What texts add to the counters: all their documents as copies, but for the original of each."""
    latest = texts.groupBy("text", "mask", *_BY).agg(F.max("docs").alias("docs"), F.min("first").alias("first"))
    originals = latest.groupBy("text").agg(F.min(F.struct("first", *_BY, "mask")).alias("o")).select("o.*")
    copies = latest.select((F.col("mask") + copy).alias("mask"), *_BY, (sign * F.col("docs")).alias("docs"))
    entry = lambda mask, n: F.struct(mask.alias("mask"), F.lit(n).cast("long").alias("docs"))
    moved = originals.select(*_BY, F.explode(F.array(entry(F.col("mask"), sign), entry(F.col("mask") + copy, -sign))).alias("e"))
    return copies.unionByName(moved.select("e.*", *_BY))


def count_failures(stream: DataFrame, fails: Mapping[str, Column], labels: DataFrame, job_dir: str, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``mask``, ``part``, ``good``, ``toxic`` and ``docs``: how many documents fail the same filters.

    Bit i of ``mask`` stands for the i-th of ``fails``, conditions on the text alone that are never null, and the next bit for being a copy:
    another document with a smaller id has the same text. ``labels`` has one row an id with booleans ``good`` and ``toxic``. Null texts
    are empty ones, null parts are named by the empty string, and null ids are larger than all others. Of rows that repeat an
    id and its text one is the original. A later call with the same ``job_dir`` reads new files only.
    """
    spark = stream.sparkSession
    copy = 1 << len(fails)
    mask = reduce(lambda total, f: total + f, [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails.values())], F.lit(0))
    part = F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    rows = stream.select(F.col(id_col).alias("id"), part, F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text"), mask.alias("mask"))
    marked = rows.join(labels.select(F.col(id_col).alias("id"), "good", "toxic"), "id", "left")
    marked = marked.withColumns({name: F.coalesce(F.col(name), F.lit(False)) for name in ("good", "toxic")})
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id")).alias("first")
    held = marked.groupBy("text", "mask", *_BY).agg(F.count("*").alias("docs"), first)
    texts_schema = _TEXTS.format(id=rows.schema["id"].dataType.simpleString())
    texts, counters = f"{job_dir}/texts", f"{job_dir}/counters"
    for path, schema in ((texts, texts_schema), (counters, _COUNTERS)):
        spark.createDataFrame([], schema).drop("epoch").write.mode("ignore").parquet(f"{path}/epoch=-1")

    def update(changed: DataFrame, epoch: int) -> None:
        # folders are named for the micro-batch, so one that runs again after a failure replaces its own
        changed.write.mode("overwrite").parquet(f"{texts}/epoch={epoch}")
        known = spark.read.schema(texts_schema).parquet(texts)
        now = known.where(F.col("epoch") == epoch)
        delta = _contribution(now, copy, 1)
        if epoch:
            before = known.where(F.col("epoch") < epoch).join(now.select("text").distinct(), "text", "left_semi")
            delta = _contribution(before.unionByName(now), copy, 1).unionByName(_contribution(before, copy, -1))
        summed = delta.groupBy("mask", *_BY).agg(F.sum("docs").alias("docs")).where("docs <> 0")
        summed.coalesce(1).write.mode("overwrite").parquet(f"{counters}/epoch={epoch}")

    query = held.writeStream.outputMode("update").foreachBatch(update).option("checkpointLocation", f"{job_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(_COUNTERS).parquet(counters).groupBy("mask", *_BY).agg(F.sum("docs").alias("docs")).where("docs > 0")


def interactions(counted: DataFrame, filters: str) -> DataFrame:
    """The outcome of every step of every order of ``filters`` (one letter a bit of ``mask``), for each part.

    A part has as many rows as there are orders and steps, so the number of filters is what to keep small.
    """
    n = F.sum("docs")
    only = lambda name: F.coalesce(F.sum(F.when(F.col(name), F.col("docs"))), F.lit(0))
    masks = counted.groupBy("part", "mask").agg(n.alias("docs"), only("good").alias("good"), only("toxic").alias("toxic"))
    bits = {f: 1 << i for i, f in enumerate(filters)}
    steps = [{"filter_order": "".join(o), "step": i + 1, "own": bits[f], "earlier": sum(bits[e] for e in o[:i])} for o in permutations(filters) for i, f in enumerate(o)]
    each = F.explode(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,earlier:int>>"))
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) > 0, F.col("mask").bitwiseAND(F.col("earlier")) > 0
    total = lambda condition, value="docs": F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")
    outcome = masks.select("*", each.alias("s")).select("part", "mask", "docs", "good", "toxic", "s.*").groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley")
    return outcome.select("*", shapley).drop("own")


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: A too short, B repetitive, C mostly capitals for prose, D holding signs of markup or code."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]++", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def document_filter_audit(spark: SparkSession, sf_dir: str, max_files: int | None = None, job_dir: str | None = None) -> DataFrame:
    """What five filters remove from each source in every order; the fifth, E, drops copies.

    ``max_files`` cuts the documents into micro-batches of so many files; the result is the same.
    """
    path = f"{sf_dir}/documents.parquet"
    stream = line_stream(spark, path, spark.read.parquet(path).schema, max_files)
    marks = spark.read.parquet(f"{sf_dir}/labels.parquet").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    counted = count_failures(stream, text_filters(F.col("text")), marks, job_dir or new_job_dir(spark, "filter-audit"))
    return interactions(counted, "ABCDE")
