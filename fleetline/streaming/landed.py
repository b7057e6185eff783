"""Structured Streaming over landed lines: register upserts, first sightings, hourly quality.

A micro-batch may run again after a restart. Changes to the register therefore lie in folders named after
the batch, and the aggregates append updates that may repeat without effect. Checkpoints live under the job folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetline import storage
from fleetline.functions.records import is_json_object
from fleetline.operators.dedup import latest_per_key
from fleetline.operators.flatten import flatten_lines
from fleetline.operators.merge import upsert
from fleetline.operators.versions import with_id
from fleetline.schemas import KEY, REGISTER_COLUMNS, VERSION_COLUMNS, register_schema
from fleetline.sinks.tables import RegisterStore
from fleetline.sources.tables import read_table, table_path


def line_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Landed lines as a file stream with the declared table schema."""
    # a stored table may be a single file: name it as a one-name glob, "{file}", since the
    # file source treats a plain path as a folder to list
    head, _, name = path.rstrip("/").rpartition("/")
    if "." in name and not any(ch in name for ch in "{}[]*?"):
        path = f"{head}/{{{name}}}"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


_STAMP = T.StructField("stamp", T.StructType([T.StructField("landed_at", T.TimestampType()), T.StructField("line_id", T.LongType())]))


def _stamp() -> F.Column:
    """Arrival order of a line: landed_at, then line_id."""
    return F.struct(F.col("landed_at").cast("timestamp").alias("landed_at"), F.col("line_id").alias("line_id"))


class StreamingRegister:
    """Applies micro-batches of landed lines to a register, the last arrival winning.

    A micro-batch appends its own latest versions to a table of changes and rewrites nothing. Readers put the latest
    change of each id over the register; ``merge`` is a job of its own that moves them into it. Changes keep their arrival
    stamp (landed_at, line_id), so the result does not depend on how the stream is cut or ordered.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.job_dir = job_dir.rstrip("/")
        self.register = RegisterStore(spark, f"{self.job_dir}/register")
        self.initial: DataFrame | None = None

    def bootstrap(self, initial: DataFrame) -> None:
        """The register starts as ``initial`` (read in place until the first merge)."""
        self.initial = initial.select(*REGISTER_COLUMNS)

    def apply_batch(self, batch: DataFrame, epoch: int) -> None:
        """Append what a micro-batch brings; one that runs again replaces its own folder."""
        parsed = flatten_lines(batch, keep=["line_id", "landed_at", "batch_id", "line_no", "source_file"])
        parsed.where(F.col(KEY).isNull()).select("batch_id", "source_file", "line_no", "line_id").write.mode("overwrite").parquet(
            f"{self.job_dir}/quarantine/epoch={epoch}"
        )
        valid = parsed.where(F.col(KEY).isNotNull()).withColumn("stamp", _stamp())
        latest = latest_per_key(valid.select(*REGISTER_COLUMNS, "stamp"), [KEY], ["stamp"])
        latest.write.mode("overwrite").parquet(f"{self.job_dir}/changes/epoch={epoch}")

    def _merged(self) -> int:
        """The last micro-batch that the register holds already. Marks count once their register version is committed."""
        committed = set(self.register.versions.committed())
        marks = [name.split("-") for name in storage.list_dirs(self.spark, f"{self.job_dir}/merged")]
        return max((int(epoch) for version, epoch in marks if int(version) in committed), default=-1)

    def _last_epoch(self) -> int:
        return max((int(name.split("=")[1]) for name in storage.list_dirs(self.spark, f"{self.job_dir}/changes")), default=-1)

    def changes(self) -> DataFrame:
        """The latest version of every id that came since the last merge."""
        schema = T.StructType([*register_schema().fields, _STAMP, T.StructField("epoch", T.IntegerType())])
        merged = self._merged()
        if self._last_epoch() <= merged:
            return self.spark.createDataFrame([], register_schema())
        every = self.spark.read.schema(schema).parquet(f"{self.job_dir}/changes")
        fresh = every.where(F.col("epoch") > merged).select(KEY).distinct()
        # a late line may come after a merge that a later one was part of, so earlier changes of these ids count too
        return latest_per_key(every.join(fresh, KEY, "left_semi").select(*REGISTER_COLUMNS, "stamp"), [KEY], ["stamp"]).drop("stamp")

    def merge(self) -> None:
        """Move the changes into the parts of the register that hold their ids."""
        last = self._last_epoch()
        if last <= self._merged():
            return
        number = self.register.versions.next_number()
        latest = f"{self.job_dir}/merging/v{number:06d}"
        self.changes().write.mode("overwrite").parquet(latest)
        self.spark.range(0).write.mode("overwrite").parquet(f"{self.job_dir}/merged/{number}-{last}")
        self.register.merge(self.spark.read.parquet(latest), self.initial)

    def read(self) -> DataFrame:
        """The register with all changes, merged or not."""
        return upsert(self.register.read() if self.register.exists() else self.initial, self.changes())


def streaming_ingest(spark: SparkSession, folder: str, max_files: int | None = None, job_dir: str | None = None) -> DataFrame:
    """Upsert landed lines read as a stream into the register; returns the final register."""
    job = job_dir or storage.new_job_dir(spark, "streaming_ingest")
    target = StreamingRegister(spark, job)
    target.bootstrap(read_table(spark, folder, "vehicle_register").select(*REGISTER_COLUMNS))
    lines_schema = read_table(spark, folder, "vehicle_lines").schema
    stream = line_stream(spark, table_path(folder, "vehicle_lines"), lines_schema, max_files)
    query = (
        stream.writeStream.foreachBatch(target.apply_batch)
        .option("checkpointLocation", f"{job}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    target.merge()
    return target.read().select(*VERSION_COLUMNS)


# ---------------------------------------------------------------- running aggregates


def _updates(aggregate: DataFrame, job: str) -> DataFrame:
    """Run a streaming aggregation over all that has arrived; returns every update it has given so far.

    Each micro-batch appends its changed groups. A batch replayed after a restart appends them again, so
    readers must combine a group's updates with ``min`` or ``max``, which repeats don't change.
    """
    path = f"{job}/updates"
    spark = aggregate.sparkSession
    spark.createDataFrame([], aggregate.schema).write.mode("append").parquet(path)
    query = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(lambda changed, epoch: changed.write.mode("append").parquet(path))
        .option("checkpointLocation", f"{job}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(aggregate.schema).parquet(path)


def streaming_daily_registrations(spark: SparkSession, folder: str, max_files: int | None = None, job_dir: str | None = None) -> DataFrame:
    """Newly seen vehicles per registration date and region over the landed-line stream.

    The earliest line of each id (by landed_at, then line_id) lives in the state store, so later versions never
    move a vehicle and a late earlier line does.
    """
    job = job_dir or storage.new_job_dir(spark, "streaming_daily_registrations")
    lines_schema = read_table(spark, folder, "vehicle_lines").schema
    stream = line_stream(spark, table_path(folder, "vehicle_lines"), lines_schema, max_files)
    flat = flatten_lines(stream, keep=["line_id", "landed_at"]).where(F.col(KEY).isNotNull())
    sighting = F.struct(_stamp().alias("stamp"), F.col("data_pierwszej_rejestracji_w_kraju").alias("reg_date"), "wojewodztwo_kod")
    updates = _updates(flat.groupBy(KEY).agg(F.min(sighting).alias("first")), job)
    first = updates.groupBy(KEY).agg(F.min("first").alias("first"))
    return first.groupBy("first.reg_date", "first.wojewodztwo_kod").agg(F.count("*").alias("new_vehicles"))


def streaming_quality_counts(spark: SparkSession, folder: str, max_files: int | None = None, job_dir: str | None = None) -> DataFrame:
    """Hourly tumbling-window counts of landed lines, invalid lines, missing ids and files.

    The stream counts per hour and file, so its state is a row of numbers for each. No watermark is set, because
    late lines must still count in their own window. Counts only grow: the greatest is the latest.
    """
    job = job_dir or storage.new_job_dir(spark, "streaming_quality_counts")
    lines_schema = read_table(spark, folder, "vehicle_lines").schema
    stream = line_stream(spark, table_path(folder, "vehicle_lines"), lines_schema, max_files)
    checked = with_id(stream.select("landed_at", "batch_id", "line")).withColumn("_valid", is_json_object(F.col("line")))
    counts = checked.groupBy(F.window("landed_at", "1 hour").alias("w"), "batch_id").agg(
        F.count("*").alias("lines"),
        F.count_if(~F.col("_valid")).alias("invalid_json"),
        F.count_if(F.col("_valid") & F.col(KEY).isNull()).alias("null_id"),
    )
    names = ["lines", "invalid_json", "null_id"]
    updates = _updates(counts.select(F.col("w.start").cast("timestamp").alias("window_start"), "batch_id", *names), job)
    latest = updates.groupBy("window_start", "batch_id").agg(*[F.max(n).alias(n) for n in names])
    return latest.groupBy("window_start").agg(*[F.sum(n).alias(n) for n in names], F.count("batch_id").alias("files"))
