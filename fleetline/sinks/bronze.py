"""Bronze landing: raw records as NDJSON, one file per extraction slice.

Files are keyed by pipeline folder and slice (``batch_id``); dynamic partition
overwrite makes a rerun replace only the slices it writes, and the committer makes a
file visible only once complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetline import storage
from fleetline.operators.links import written
from fleetline.operators.pages import chain_records, classify_pages, walk_chains


def write_ndjson(lines: DataFrame, path: str, slice_col: str = "batch_id", order_col: str = "line_no") -> None:
    """Write ``line`` texts, one per row, into one file per slice, in ``order_col`` order."""
    (
        lines.repartition(slice_col)
        .sortWithinPartitions(slice_col, order_col)
        .select(slice_col, "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(slice_col)
        .text(path)
    )


def write_empty(slices: DataFrame, path: str) -> None:
    """Give every slice (one column) an empty file in place of what it has, all in one job.

    The text writer can't make a file without a line; the CSV writer leaves out rows that hold nothing but a null.
    """
    nothing = slices.withColumn("line", F.lit(None).cast("string"))
    nothing.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*slices.columns).csv(path)


def landed_lines(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of every complete chain as landed lines, plus the chain status per slice."""
    classified = classify_pages(pages)
    steps = walk_chains(classified)
    records = chain_records(classified, steps)
    # line numbers run along the chain: a page's offset is the record count of the pages
    # before it, computed over the page steps (one row per page), never over records
    before = Window.partitionBy("batch_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = steps.where(F.col("status") == "ok").select(
        "batch_id", "page_no", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("_offset")
    )
    slices = pages.groupBy("batch_id").agg(
        F.first("region_arg").alias("region_arg"),
        F.to_date(F.first("date_from"), "yyyyMMdd").alias("window_from"),
        F.to_date(F.first("date_to"), "yyyyMMdd").alias("window_to"),
    )
    lines = (
        records.join(offsets, ["batch_id", "page_no"])
        .select("batch_id", (F.col("_offset") + F.col("record_no")).cast("int").alias("line_no"), F.col("record").alias("line"))
        .join(slices, "batch_id")
    )
    status = steps.groupBy("batch_id").agg(F.first("status").alias("status"))
    return lines.select("batch_id", "region_arg", "window_from", "window_to", "line_no", "line"), status


def land_slices(spark: SparkSession, pages: DataFrame, path: str, status_path: str | None = None) -> DataFrame:
    """Land complete slices; failed slices land nothing and are reported in ``status_path``
    (one row per slice: ok, broken or bad_envelope). Returns the landed lines."""
    lines, status = landed_lines(pages)
    # pages are parsed once: the files and the result both come from the stored lines
    lines = written(lines, f"{storage.new_job_dir(spark, 'landed_lines')}/lines")
    write_ndjson(lines, path)
    # a slice that no longer has records writes nothing above; its file is replaced by an empty one
    empty = status.where(F.col("status") == "ok").join(lines.select("batch_id").distinct(), "batch_id", "left_anti")
    write_empty(empty.select("batch_id"), path)
    if status_path:
        status.write.mode("overwrite").parquet(status_path)
    return lines


def write_lines(lines: DataFrame, path: str) -> None:
    """Land raw records (``line``) as NDJSON files; the committer publishes them whole."""
    lines.select("line").write.mode("overwrite").option("lineSep", "\n").text(path)

