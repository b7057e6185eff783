"""Scans of landed raw vehicle records (NDJSON) with the declared record schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.functions.records import flat_columns_sql, parse_record, written_text
from fleetline.schemas import TEXT_PATHS


def read_ndjson_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Landed NDJSON as raw text lines with their file.

    Spark-written folders need no filter (uncommitted output stays in hidden
    ``_temporary`` folders); for folders written by other tools pass ``glob="*.ndjson"``
    so half-written ``*.part`` files are skipped.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return (
        reader.text(path)
        .withColumnRenamed("value", "line")
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


def read_vehicle_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Typed scan of landed vehicle NDJSON: one flat 71-column row per line.

    Lines are read as text and typed with ``from_json`` so that every field is checked
    even when a later projection prunes it (a pruned file scan would skip parsing).
    """
    lines = read_ndjson_lines(spark, path, glob)
    return lines.select(parse_record(F.col("line")).alias("r"), written_text(F.col("line"), TEXT_PATHS).alias("w"), "source_file").selectExpr(*flat_columns_sql("r", "w"), "source_file")
