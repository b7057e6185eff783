"""Stream aggregates over several micro-batches and a restart equal the same query over all lines at once."""

from __future__ import annotations

import pytest

from fleetline import storage
from fleetline.streaming import landed as streams


@pytest.mark.parametrize("job", [streams.streaming_daily_registrations, streams.streaming_quality_counts])
def test_restarted_stream_counts_late_lines_once(spark, tables, job):
    lines = spark.read.parquet(str(tables / "sf0.001" / "vehicle_lines.parquet"))
    folder = storage.new_job_dir(spark, "test_stream")
    job_dir = storage.new_job_dir(spark, "test_stream_job")
    landed = f"{folder}/vehicle_lines.parquet"
    # the later half arrives first
    middle = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    lines.where(lines.line_id > middle).repartition(2).write.parquet(landed)
    job(spark, folder, max_files=1, job_dir=job_dir).collect()
    lines.where(lines.line_id <= middle).coalesce(1).write.mode("append").parquet(landed)
    got = job(spark, folder, max_files=1, job_dir=job_dir)
    assert not any(node in got._jdf.queryExecution().executedPlan().toString() for node in ("Python", "Pandas"))
    want = job(spark, str(tables / "sf0.001"))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
