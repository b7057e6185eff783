"""Laws of the load pipelines on the stored test tables: replay, restart, stream = batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetline import storage
from fleetline.plans import loads
from fleetline.plans.loads import RegisterLoader
from fleetline.schemas import REGISTER_COLUMNS, VERSION_COLUMNS
from fleetline.sources.tables import read_register, read_table
from fleetline.streaming import landed as streams
from rowcompare import same

def rows(df):
    return [tuple(r) for r in df.select(*VERSION_COLUMNS).collect()]

def test_rolling_ingest_run_by_run_equals_all_at_once_and_replay_is_noop(spark, tables):
    folder = str(tables / "odd")
    register = read_table(spark, folder, "vehicle_register").select(*REGISTER_COLUMNS)
    lines = read_table(spark, folder, "vehicle_lines").where(F.col("pipeline") == "current")
    once = RegisterLoader(spark, storage.new_job_dir(spark, "test_once"))
    once.bootstrap(register)
    once.apply(lines)
    stepwise = RegisterLoader(spark, storage.new_job_dir(spark, "test_steps"))
    stepwise.bootstrap(register)
    runs = [r.run_date for r in lines.select("run_date").distinct().orderBy("run_date").collect()]
    for chunk in (runs[: len(runs) // 2], runs[len(runs) // 2 :]):
        stepwise.apply(lines.where(F.col("run_date").isin(chunk)))
    assert same(rows(once.read()), rows(stepwise.read()))
    affected = stepwise.apply(lines)
    assert affected.count() == 0
    assert same(rows(once.read()), rows(stepwise.read()))

def test_register_is_written_partitioned_with_string_codes(spark, tables):
    folder = str(tables / "sf0.001")
    job = storage.new_job_dir(spark, "test_layout")
    loader = RegisterLoader(spark, job)
    loader.bootstrap(read_table(spark, folder, "vehicle_register").select(*REGISTER_COLUMNS))
    loader.apply(read_table(spark, folder, "vehicle_lines"))
    path = loader.register.versions.latest_path()
    assert any(d.startswith("wojewodztwo_kod=") for d in storage.list_dirs(spark, path))
    back = read_register(spark, path)
    assert back.columns == REGISTER_COLUMNS
    assert back.where(F.col("wojewodztwo_kod") == "02").count() > 0
    assert "PartitionFilters: [isnotnull(wojewodztwo_kod" in back.where(F.col("wojewodztwo_kod") == "02")._jdf.queryExecution().executedPlan().toString()

def test_stream_cut_into_many_batches_equals_one_batch(spark, tables):
    folder = str(tables / "sf0.001")
    job = storage.new_job_dir(spark, "test_stream_input")
    lines = read_table(spark, folder, "vehicle_lines")
    lines.repartition(6, "run_date").write.parquet(f"{job}/lines")

    one = streams.streaming_ingest(spark, folder)
    target = streams.StreamingRegister(spark, storage.new_job_dir(spark, "test_stream"))
    target.bootstrap(read_table(spark, folder, "vehicle_register").select(*REGISTER_COLUMNS))
    stream = streams.line_stream(spark, f"{job}/lines", lines.schema, max_files=1)
    q = stream.writeStream.foreachBatch(target.apply_batch).option("checkpointLocation", f"{job}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    assert same(rows(one), rows(target.read()))


def test_bronze_rerun_replaces_only_its_slices(spark, tables):
    from fleetline.sinks.bronze import landed_lines, write_ndjson

    pages = read_table(spark, str(tables / "sf0.01"), "api_pages")
    lines, _ = landed_lines(pages)
    path = f"{storage.new_job_dir(spark, 'test_bronze')}/bronze"
    write_ndjson(lines, path)
    first = sorted(storage.list_dirs(spark, path))
    one = lines.select("batch_id").distinct().orderBy("batch_id").first()[0]
    write_ndjson(lines.where(F.col("batch_id") == one), path)
    assert sorted(storage.list_dirs(spark, path)) == first
    back = spark.read.text(path).count()
    assert back == lines.count()


def test_failure_between_commit_and_log_then_rerun_gives_same_table(spark, tables):
    folder = str(tables / "sf0.001")
    register = read_table(spark, folder, "vehicle_register").select(*REGISTER_COLUMNS)
    lines = read_table(spark, folder, "vehicle_lines").where(F.col("pipeline") == "current")
    clean = RegisterLoader(spark, storage.new_job_dir(spark, "test_clean"))
    clean.bootstrap(register)
    clean.apply(lines)

    job = storage.new_job_dir(spark, "test_crash")
    crashed = RegisterLoader(spark, job)
    crashed.bootstrap(register)

    def fail(*args, **kwargs):
        raise RuntimeError("stopped before the completion record")

    crashed.log.mark_done = fail
    try:
        crashed.apply(lines)
    except RuntimeError:
        pass
    assert crashed.log.done_batches().count() == 0
    rerun = RegisterLoader(spark, job)
    rerun.bootstrap(register)
    rerun.apply(lines)
    assert same(rows(clean.read()), rows(rerun.read()))
    assert rerun.log.done_batches().count() == lines.select("batch_id").distinct().count()


def test_stream_micro_batch_replay_changes_nothing(spark, tables):
    folder = str(tables / "sf0.001")
    lines = read_table(spark, folder, "vehicle_lines")
    target = streams.StreamingRegister(spark, storage.new_job_dir(spark, "test_replay"))
    target.bootstrap(read_table(spark, folder, "vehicle_register").select(*REGISTER_COLUMNS))
    target.apply_batch(lines, 0)
    first = rows(target.read())
    target.apply_batch(lines, 0)
    assert same(first, rows(target.read()))
    target.apply_batch(lines, 1)
    assert same(first, rows(target.read()))
