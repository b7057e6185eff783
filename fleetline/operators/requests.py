"""A scan of the registry interface over its recorded request log.

The log answers requests as the interface would: each try in turn, until one succeeds or
fails for good. Chains of next links are followed for all slices at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline import storage
from fleetline.operators.links import follow_links, written
from fleetline.operators.pages import classify_pages, unnest_records

ENDPOINT = "https://registry.example.invalid/pojazdy"
RETRIED_STATUSES = [429, 500, 502, 503, 504]
MOST_RETRIES = 5

_PARAMS = "array<struct<name:string,value:string>>"
_NO_PARAMS = "[]"


def request_params(params: Column) -> Column:
    """Query parameters as one text, whatever their order; null counts as none."""
    return F.to_json(F.array_sort(F.coalesce(params, F.array().cast(_PARAMS))), {"ignoreNullFields": "false"})


def slice_params() -> Column:
    """The parameters of a slice's first request: all vehicles of a region and date window, with all fields."""
    values = {
        "wojewodztwo": F.col("region_code"),
        "data-od": F.date_format("date_from", "yyyyMMdd"),
        "data-do": F.date_format("date_to", "yyyyMMdd"),
        "pokaz-wszystkie-pola": F.lit("true"),
        "tylko-zarejestrowane": F.lit("false"),
        "limit": F.lit("500"),
    }
    return request_params(F.array(*[F.struct(F.lit(n).alias("name"), v.alias("value")) for n, v in values.items()]).cast(_PARAMS))


def successful_answers(log: DataFrame) -> DataFrame:
    """The response each request ends with, for requests that succeed: ``url``, ``params`` and ``request_id``.

    No response and the statuses of a busy or failing server are retried, ``MOST_RETRIES`` times at most.
    """
    tries = log.select("url", request_params(F.col("params")).alias("params"), "attempt", "request_id", "http_status")
    order = Window.partitionBy("url", "params").orderBy("attempt", "request_id")
    made = tries.withColumn("n", F.row_number().over(order)).where(F.col("n") <= MOST_RETRIES + 1)
    final = made.where(F.col("http_status").isNotNull() & ~F.col("http_status").isin(RETRIED_STATUSES))
    last = final.groupBy("url", "params").agg(F.min(F.struct("n", "http_status", "request_id")).alias("last"))
    return last.where("last.http_status = 200").select("url", "params", "last.request_id")


def scan_slices(slices: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of all slices that succeed, and every slice's ``status``: ``ok`` or why it failed.

    ``reversed_dates`` slices are refused before any request. The others fail at the first page with ``no_success``,
    ``repeated_link``, ``invalid_json`` or ``missing_data``. Records have ``slice_id``, ``page_no`` (from 1),
    ``record_no`` (from 0 on each page), ``id`` and ``record``.
    """
    folder = storage.new_job_dir(slices.sparkSession, "registry_scan")
    bodies = log.select("request_id", "body")
    pages = written(classify_pages(successful_answers(log).join(bodies, "request_id")).drop("body"), f"{folder}/pages")
    asked = slices.where("date_from <= date_to").select("slice_id", F.lit(ENDPOINT).alias("url"), slice_params().alias("params"))
    linked = pages.where((F.col("params") == _NO_PARAMS) & F.col("next_url").isNotNull()).select(F.col("url").alias("link"), "next_url")
    starts = asked.join(pages.where(F.col("next_url").isNotNull()), ["url", "params"]).select("slice_id", F.col("next_url").alias("link"))
    later = follow_links(starts, linked, folder)
    steps = asked.withColumn("page_no", F.lit(1)).unionByName(later.select("slice_id", "page_no", F.col("link").alias("url"), F.lit(_NO_PARAMS).alias("params")))
    reached = steps.join(pages.select("url", "params", "request_id", "envelope"), ["url", "params"], "left")
    visits = reached.groupBy("slice_id", "url", "params").agg(
        F.min(F.struct("page_no", "request_id", "envelope")).alias("page"), F.count("*").alias("visits")
    )
    fault = (
        F.when(F.col("page.request_id").isNull(), "no_success")
        .when(F.col("page.envelope").isin("invalid_json", "missing_data"), F.col("page.envelope"))
        .when(F.col("visits") > 1, "repeated_link")
    )
    walked = written(visits.select("slice_id", "page.page_no", "page.request_id", fault.alias("fault")), f"{folder}/walked")
    faults = walked.where(F.col("fault").isNotNull()).groupBy("slice_id").agg(F.min_by("fault", "page_no").alias("fault"))
    status = slices.join(faults, "slice_id", "left").select(
        *slices.columns, F.when(F.col("date_from") <= F.col("date_to"), F.coalesce("fault", F.lit("ok"))).otherwise("reversed_dates").alias("status")
    )
    complete = walked.join(faults, "slice_id", "left_anti").join(pages.select("request_id", "data"), "request_id")
    records = unnest_records(complete, ["slice_id", "page_no"]).withColumnRenamed("pos", "record_no")
    return records.select("slice_id", "page_no", "record_no", "id", "record"), status
