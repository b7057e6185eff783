"""Jobs that scan the registry interface: the scan alone, and a run from scan to register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline import storage
from fleetline.operators.dedup import latest_per_key
from fleetline.operators.flatten import flatten_lines
from fleetline.operators.merge import upsert
from fleetline.operators.requests import scan_slices
from fleetline.operators.versions import with_id
from fleetline.schemas import KEY, REGISTER_COLUMNS, VERSION_COLUMNS
from fleetline.sinks.bronze import write_ndjson
from fleetline.sinks.tables import RegisterStore
from fleetline.sources.tables import read_table

RUN = ["date_from", "date_to"]


def registry_api_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All records of every requested slice that the interface answers in full.

    Failed slices give no rows; they are written with their reasons to ``failed_slices`` in the job's folder.
    """
    records, status = scan_slices(read_table(spark, folder, "scan_slices"), read_table(spark, folder, "api_requests"))
    status.where("status <> 'ok'").write.parquet(f"{storage.new_job_dir(spark, 'registry_api_scan')}/failed_slices")
    return records


def load_runs(records: DataFrame, status: DataFrame, register: DataFrame, job_dir: str) -> DataFrame:
    """Land scanned slices, then upsert every run whose slices all succeeded; returns the new register.

    A run is all slices of one date window. Of an id's records the one of the latest window wins, then the last
    slice, page and place. Below ``job_dir`` stay the landed lines (``bronze``), the records without an id
    (``quarantine``), the failed slices, and each run's slices and rows affected (``runs``).
    """
    spark = records.sparkSession
    status.write.parquet(f"{job_dir}/slices")
    status = spark.read.parquet(f"{job_dir}/slices")
    status.where("status <> 'ok'").write.parquet(f"{job_dir}/failed_slices")
    records.withColumnRenamed("record", "line").drop("id").write.parquet(f"{job_dir}/records")
    lines = spark.read.parquet(f"{job_dir}/records")
    write_ndjson(lines.withColumn("place", F.struct("page_no", "record_no")), f"{job_dir}/bronze", "slice_id", "place")

    runs = status.groupBy(*RUN).agg(F.count("*").alias("slices"), F.count_if(F.col("status") != "ok").alias("failed"))
    loaded = status.join(runs.where("failed = 0"), RUN).select("slice_id", *RUN)
    keyed = with_id(lines.join(loaded, "slice_id"))
    keyed.where(F.col(KEY).isNull()).write.parquet(f"{job_dir}/quarantine")
    valid = keyed.where(F.col(KEY).isNotNull())
    affected = valid.groupBy(*RUN).agg(F.count_distinct(KEY).alias("affected"))
    runs.join(affected, RUN, "left").fillna(0, ["affected"]).write.parquet(f"{job_dir}/runs")

    order = ["date_to", "date_from", "slice_id", "page_no", "record_no"]
    latest = latest_per_key(valid.select(KEY, *order, "line"), [KEY], order)
    flatten_lines(latest.select("line"), keep=[], checked=True).write.parquet(f"{job_dir}/staging")
    store = RegisterStore(spark, f"{job_dir}/register")
    store.commit(upsert(register, spark.read.parquet(f"{job_dir}/staging").select(*REGISTER_COLUMNS), stored=True))
    return store.read()


def extract_and_load_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run end to end: scan the requested slices, land them, and load complete runs into the register."""
    records, status = scan_slices(read_table(spark, folder, "scan_slices"), read_table(spark, folder, "api_requests"))
    register = read_table(spark, folder, "vehicle_register").select(*REGISTER_COLUMNS)
    return load_runs(records, status, register, storage.new_job_dir(spark, "extract_and_load_run")).select(*VERSION_COLUMNS)
