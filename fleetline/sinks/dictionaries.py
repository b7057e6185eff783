"""Dictionary snapshots as landed files: one multi-line JSON document per run date and dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.operators.dictionaries import snapshots_per_run


def snapshot_file_name(run_date, dictionary):
    """``<yyyyMMdd>_dictionary_<name>.json`` from the run date and the dictionary name as stored."""
    return F.concat(F.date_format(run_date, "yyyyMMdd"), F.lit("_dictionary_"), dictionary, F.lit(".json"))


def land_dictionary_documents(docs: DataFrame, path: str) -> None:
    """Write the latest fetch of each (run date, dictionary) as its own file.

    Files live under ``run=<yyyyMMdd>/dictionary=<name>/``. Repartitioning on exactly
    those two columns puts each document in one task, hence one file per folder, and
    dynamic partition overwrite makes a rerun replace only the folders it writes.
    """
    latest = snapshots_per_run(docs)
    out = latest.select(
        F.date_format("run_date", "yyyyMMdd").alias("run"),
        F.col("dictionary"),
        F.col("doc").alias("value"),
    )
    (
        out.repartition("run", "dictionary")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run", "dictionary")
        .text(path)
    )


def read_landed_dictionaries(spark: SparkSession, path: str) -> DataFrame:
    """Read landed documents back whole, one row per file, with run date and dictionary."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    file_path = F.col("_metadata.file_path")
    run = F.to_date(F.regexp_extract(file_path, r"/run=(\d{8})/", 1), "yyyyMMdd")
    name = F.regexp_extract(file_path, r"/dictionary=([^/]+)/", 1)
    return raw.select(
        run.alias("run_date"),
        name.alias("dictionary"),
        snapshot_file_name(run, name).alias("file_name"),
        # the text writer ends every document with one newline; drop exactly that one
        F.regexp_replace(F.col("value"), "\n$", "").alias("doc"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("long").alias("doc_id"),
    )
