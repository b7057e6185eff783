"""Merges touch only the parts of the register that hold their vehicles, and survive a stop at any point."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetline import storage
from fleetline.plans.loads import RegisterLoader
from fleetline.schemas import REGISTER_COLUMNS, register_schema
from fleetline.sources.tables import read_table
from fleetline.streaming.landed import StreamingRegister
from rowcompare import same


def vehicles(spark, rows):
    found = spark.createDataFrame(rows, "id string, wojewodztwo_kod string, marka string")
    return found.select(*[F.col(f.name) if f.name in found.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in register_schema()])


def test_repeating_the_latest_run_changes_nothing(spark, tables):
    folder = str(tables / "odd")
    lines = read_table(spark, folder, "vehicle_lines")
    loader = RegisterLoader(spark, storage.new_job_dir(spark, "test_repeat"))
    loader.register.create_if_absent(read_table(spark, folder, "vehicle_register"))
    loader.apply(lines)
    columns = [*REGISTER_COLUMNS, "last_run"]
    first = [tuple(r) for r in loader.register.read_parts().select(*columns).collect()]
    last = lines.agg(F.max("run_date")).first()[0]
    again = lines.where(F.col("run_date") == F.lit(last)).withColumn("batch_id", -F.col("batch_id") - 1)
    loader.apply(again)
    assert same(first, [tuple(r) for r in loader.register.read_parts().select(*columns).collect()])


def test_reads_are_equal_before_and_after_changes_are_merged(spark, tables):
    folder = str(tables / "sf0.001")
    lines = read_table(spark, folder, "vehicle_lines")
    target = StreamingRegister(spark, storage.new_job_dir(spark, "test_changes"))
    target.bootstrap(read_table(spark, folder, "vehicle_register"))
    rows = lambda: [tuple(r) for r in target.read().collect()]
    # the later half arrives and is merged first
    target.apply_batch(lines.where("line_id % 2 = 1"), 0)
    target.merge()
    target.apply_batch(lines.where("line_id % 2 = 0"), 1)
    unmerged = rows()
    target.merge()
    assert same(unmerged, rows()) and target.changes().isEmpty()
    once = StreamingRegister(spark, storage.new_job_dir(spark, "test_changes"))
    once.bootstrap(read_table(spark, folder, "vehicle_register"))
    once.apply_batch(lines, 0)
    assert same(unmerged, [tuple(r) for r in once.read().collect()])
