"""Loading landed vehicle lines into the register: flatten, versions, upserts, pipelines.

Every job here is set-based: a whole set of landed files is merged with one anti-join
and one union, however many files it holds. Applying files one by one in load order
gives the same table, because each id simply keeps its latest version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetline import storage
from fleetline.operators.dedup import latest_per_key
from fleetline.operators.dictionaries import refreshed_entries, region_keys
from fleetline.operators.flatten import flatten_lines
from fleetline.operators.merge import accepted_batches, assert_unique_keys, upsert
from fleetline.operators.versions import LOAD_ORDER, keyed_lines, latest_versions, quarantined
from fleetline.schemas import KEY, REGISTER_COLUMNS, VEHICLE_FIELDS, VERSION_COLUMNS, register_schema
from fleetline.sinks.tables import IngestLog, RegisterStore
from fleetline.sources.tables import read_lines, read_table

FLATTEN_REPORT_COLUMNS = [
    "line_id",
    "id",
    "type",
    "link_self",
    "typ_attr",
    "dmc",
    "marka",
    "rok_produkcji",
    "data_pierwszej_rejestracji_w_kraju",
    "pojemnosc_skokowa_silnika",
    "masa_wlasna",
    "hak",
    "wojewodztwo_kod",
]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class RegisterLoader:
    """Applies landed files to a register kept under ``job_dir``.

    Steps of one load: pick files without a ``done`` log row; parse them with the
    declared schema; write invalid-JSON and null-id lines to the quarantine with their
    file and line number; reduce to one version per id and stage it; check the staged
    keys; merge them into the parts of the register that hold them; only then log the
    files as done. A stop at any point is safe: an uncommitted version is ignored and
    unlogged files are simply applied again, which changes nothing.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.job_dir = job_dir.rstrip("/")
        self.register = RegisterStore(spark, f"{self.job_dir}/register")
        self.log = IngestLog(spark, f"{self.job_dir}/ingest_log")
        self.initial: DataFrame | None = None

    def bootstrap(self, initial: DataFrame | None) -> None:
        """Start from ``initial`` (an existing register, read in place, never copied) or,
        when there is none, create an empty register with the declared schema."""
        if initial is not None:
            self.initial = initial.select(*REGISTER_COLUMNS)
        else:
            self.register.create_if_absent(self.spark.createDataFrame([], register_schema()))

    def pending(self, lines: DataFrame) -> DataFrame:
        # one number a landed file: too few to shuffle the lines for
        return lines.join(F.broadcast(self.log.done_batches()), "batch_id", "left_anti")

    def _changes(self) -> list[str]:
        """Where committed loads keep the versions they brought: each under the number of the register version it made."""
        made = {f"v{n:06d}" for n in self.register.versions.committed()}
        return [f"{self.job_dir}/changes/{name}" for name in storage.list_dirs(self.spark, f"{self.job_dir}/changes") if name in made]

    def stamps(self, columns: Sequence[str] = ()) -> DataFrame:
        """The load order of the version that the current register holds of each loaded id, with these register columns of it."""
        paths = self._changes()
        if not paths:
            nothing = self.spark.createDataFrame([], "run_date date, window_to date, line string")
            return self.spark.createDataFrame([], register_schema()).select(KEY, *columns).crossJoin(nothing)
        brought = self.spark.read.parquet(*paths).select(KEY, *columns, *LOAD_ORDER)
        # a single load has one version an id
        return brought if len(paths) == 1 else latest_per_key(brought, [KEY], list(LOAD_ORDER))

    def apply(self, lines: DataFrame) -> DataFrame:
        """Apply all pending files of ``lines`` at once; returns rows affected per file.

        A version replaces a loaded one only if it comes later in load order, so late old files
        never bring old values back. A file affects as many rows as it has ids.
        """
        started = _now()
        # this run's own folders: the version it will commit plus a unique suffix
        run = f"v{self.register.versions.next_number():06d}-{uuid.uuid4().hex[:12]}"
        # one reading of the ids feeds the file report, the quarantine and the staged versions
        keyed = keyed_lines(self.pending(lines), extra=["source_file", "line_no"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            files_path = f"{self.job_dir}/affected/{run}"
            keyed.groupBy("batch_id").agg(F.count_distinct(KEY).alias("affected")).write.parquet(files_path)
            quarantined(keyed).select("batch_id", "source_file", "line_no", "line_id", "line").write.parquet(f"{self.job_dir}/quarantine/{run}")
            # changes count once the register version of the same number is committed
            changes_path = f"{self.job_dir}/changes/v{self.register.versions.next_number():06d}"
            latest_versions(keyed, carry=LOAD_ORDER).write.mode("overwrite").parquet(changes_path)
        finally:
            keyed.unpersist()
        files = self.spark.read.parquet(files_path)
        if files.isEmpty():
            # nothing pending: the register stays at its current version
            return files
        staged = self.spark.read.parquet(changes_path)
        assert_unique_keys(staged)
        if self._changes():
            # only versions of the batch's first run or later can outrank one of its own
            first = staged.agg(F.min("run_date")).first()[0]
            known = self.stamps().where(F.col("run_date") >= F.lit(first)).select(KEY, F.struct(*LOAD_ORDER).alias("_known"))
            newer = staged.join(known, KEY, "left").where(F.col("_known").isNull() | (F.struct(*LOAD_ORDER) >= F.col("_known")))
            # the merge reads its batch several times
            newer.select(*REGISTER_COLUMNS, "run_date").write.parquet(f"{self.job_dir}/merging/{run}")
            staged = self.spark.read.parquet(f"{self.job_dir}/merging/{run}")
        version = self.register.merge(staged.select(*REGISTER_COLUMNS, F.col("run_date").alias("last_run")), self.initial)
        self.log.mark_done(files, started, version)
        return files

    def read(self) -> DataFrame:
        """The latest committed version, else the initial register."""
        if self.register.exists() or self.initial is None:
            return self.register.read()
        return self.initial


# ---------------------------------------------------------------- queries over landed lines


def vehicle_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Typed flatten of every landed line (one row per line, no cleaning)."""
    lines = read_lines(spark, folder)
    return flatten_lines(lines, keep=["line_id"]).select(*FLATTEN_REPORT_COLUMNS)


def latest_version_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One current version per vehicle id over all landed lines, the latest load winning."""
    lines = read_lines(spark, folder)
    return latest_versions(keyed_lines(lines)).select(*VERSION_COLUMNS)


def vehicle_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest landed versions into the register; writes the merged register."""
    register = read_table(spark, folder, "vehicle_register").select(*REGISTER_COLUMNS)
    lines = read_lines(spark, folder)
    loader = RegisterLoader(spark, storage.new_job_dir(spark, "vehicle_upsert"))
    loader.bootstrap(register)
    loader.apply(lines)
    return loader.read().select(*VERSION_COLUMNS)


def register_merge_in_place(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every landed run into the stored register, and say which run last wrote each vehicle.

    Runs may come one by one or together: each vehicle keeps its latest version and that version's run.
    """
    loader = RegisterLoader(spark, storage.new_job_dir(spark, "register_merge_in_place"))
    loader.register.create_if_absent(read_table(spark, folder, "vehicle_register"))
    loader.apply(read_lines(spark, folder))
    return loader.register.read_parts().select(KEY, "last_run", "marka", "rodzaj_paliwa", "masa_wlasna", "data_wyrejestrowania_pojazdu", "wojewodztwo_kod")


def region_fuel_counts(vehicles: DataFrame, names: DataFrame) -> DataFrame:
    """Vehicles per (region, fuel), nulls their own groups, with the region's name.

    Aggregate first, then attach names: the join sees one row per (region, fuel) group,
    never one per vehicle. ``names`` has ``region_code`` and ``region_name``.
    """
    counts = vehicles.groupBy("wojewodztwo_kod", "rodzaj_paliwa").agg(F.count(F.lit(1)).alias("vehicles"))
    names = names.where(F.col("region_code").isNotNull())
    joined = counts.join(names, counts["wojewodztwo_kod"] == names["region_code"], "left")
    return joined.select("wojewodztwo_kod", F.col("region_name"), "rodzaj_paliwa", "vehicles")


def merged_register(spark: SparkSession, folder: str) -> DataFrame:
    """The register with the latest landed version of every id applied, as a DataFrame
    (what ``vehicle_upsert`` writes), for reports that need the merged state but not a
    stored copy of it. Lines are read once, and only the fields that the report uses are shuffled."""
    register = read_table(spark, folder, "vehicle_register").select(*REGISTER_COLUMNS).alias("old")
    batch = latest_versions(keyed_lines(read_lines(spark, folder))).withColumn("landed", F.lit(True)).alias("new")
    both = register.join(batch, F.col(f"old.{KEY}") == F.col(f"new.{KEY}"), "full")
    return both.select(*[F.when(F.col("new.landed"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in REGISTER_COLUMNS])


def fleet_by_region_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles per region and fuel after merging all landed files, with region names."""
    names = region_keys(refreshed_entries(read_table(spark, folder, "dictionary_docs")))
    return region_fuel_counts(merged_register(spark, folder), names)


def rolling_ingest(spark: SparkSession, folder: str, job_dir: str | None = None) -> DataFrame:
    """Daily rolling load of every current-pipeline file into the register.

    All pending runs go into one merge, which equals applying them run by run because
    the latest load wins. A later call with the same ``job_dir`` loads only new files.
    """
    register = read_table(spark, folder, "vehicle_register").select(*REGISTER_COLUMNS)
    lines = read_lines(spark, folder).where(F.col("pipeline") == "current")
    loader = RegisterLoader(spark, job_dir or storage.new_job_dir(spark, "rolling_ingest"))
    loader.bootstrap(register)
    loader.apply(lines)
    return loader.read().select(*VERSION_COLUMNS)


def silver_vehicle_load(spark: SparkSession, folder: str, run_date: str = "2026-10-15") -> DataFrame:
    """Load one run's current files: scan with schema, flatten, create if absent, merge on id."""
    register = read_table(spark, folder, "vehicle_register").select(*REGISTER_COLUMNS)
    lines = read_lines(spark, folder).where(
        (F.col("pipeline") == "current") & (F.col("run_date") == F.lit(run_date).cast("date"))
    )
    loader = RegisterLoader(spark, storage.new_job_dir(spark, "silver_vehicle_load"))
    loader.bootstrap(register)
    loader.apply(lines)
    return loader.read().select(*VERSION_COLUMNS)


# ---------------------------------------------------------------- staged file-by-file loads


def staging_rows(lines: DataFrame) -> DataFrame:
    """All lines of each current file parsed; a line that is not JSON has a null id."""
    return flatten_lines(lines, keep=["batch_id", "run_date", "line_id"])


def staged_file_acceptance(staging: DataFrame) -> DataFrame:
    """Per staged file: run date, whether it is accepted, and its staging row count."""
    acceptance = accepted_batches(staging, "batch_id")
    runs = staging.groupBy("batch_id").agg(F.min("run_date").alias("run_date"))
    return acceptance.join(runs, "batch_id")


def staged_upsert_result(staging: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply every accepted file whole, in (run_date, batch_id) order; reject the rest whole.

    Sequential application collapses to: per id, the row of the last accepted file that
    holds it (accepted files hold each id once), upserted into the target, so all files
    are merged with one anti-join however many there are.
    """
    acceptance = staged_file_acceptance(staging)
    accepted = staging.join(acceptance.where("accepted").select("batch_id"), "batch_id", "left_semi")
    last = latest_per_key(accepted.select(*REGISTER_COLUMNS, "run_date", "batch_id"), [KEY], ["run_date", "batch_id"])
    return upsert(target, last.select(*REGISTER_COLUMNS), stored=True), acceptance


def staged_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Staged loads: each current file validated as one batch, merged whole or rejected whole.

    The files are parsed once into a staging table; acceptance (accepted or rejected with
    the reason counts) are written beside it; accepted files are merged into a new
    register version, which is the atomic commit. A staging table belongs to the one
    version it built, so the next load starts from an empty staging area.
    """
    register = read_table(spark, folder, "vehicle_register").select(*REGISTER_COLUMNS)
    lines = read_lines(spark, folder).where(F.col("pipeline") == "current")
    job = storage.new_job_dir(spark, "staged_upsert")
    store = RegisterStore(spark, f"{job}/register")
    n = store.versions.next_number()
    staging_path = f"{job}/staging/v{n:06d}"
    staging_rows(lines).write.mode("overwrite").parquet(staging_path)
    staging = spark.read.parquet(staging_path)
    merged, acceptance = staged_upsert_result(staging, store.read() if store.exists() else register)
    acceptance.write.mode("overwrite").parquet(f"{job}/acceptance/v{n:06d}")
    store.commit(merged)
    # the files are in the register now: leave the staging table empty
    spark.createDataFrame([], staging.schema).write.mode("overwrite").parquet(staging_path)
    return store.read().select(*VERSION_COLUMNS)


def upsert_affected_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows affected by each staged file upsert: its staging rows when accepted, else 0."""
    lines = read_lines(spark, folder).where(F.col("pipeline") == "current")
    acceptance = staged_file_acceptance(staging_rows(lines))
    return acceptance.select(
        "batch_id",
        "run_date",
        "accepted",
        F.when(F.col("accepted"), F.col("rows")).otherwise(F.lit(0)).cast("long").alias("affected"),
    )


# ---------------------------------------------------------------- change reports


def row_digest() -> Column:
    """SHA-256 of a flat vehicle row: equal for equal rows, so whole rows compare without moving 71 columns."""
    # adding zero makes -0.0 and 0.0 alike
    values = [(F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)).alias(name) for _, name, kind in VEHICLE_FIELDS]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def batch_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily run: inserted, updated, unchanged and quarantined records against the
    register state just before the run.

    The state before run r for an id is its latest version from earlier runs, else the
    register row; so every run is compared in one pass with a window over runs instead
    of replaying the runs one after another.
    """
    keyed = keyed_lines(read_lines(spark, folder).where(F.col("pipeline") == "current")).withColumnRenamed(KEY, "vehicle")
    # lines without an id form one group a run, of which only the size counts
    batches = keyed.groupBy("vehicle", "run_date").agg(F.count("*").alias("lines"), F.max(F.struct("window_to", "line")).alias("last"))
    kept = ["vehicle", "run_date", "lines"]
    rows = flatten_lines(batches.select(*kept, "last.line"), keep=kept, checked=True).select(*kept, row_digest().alias("row"))
    earlier = F.lag("row").over(Window.partitionBy("vehicle").orderBy("run_date"))
    stored = read_table(spark, folder, "vehicle_register").select(F.col(KEY).alias("vehicle"), row_digest().alias("stored"))
    compared = rows.withColumn("earlier", earlier).join(stored, "vehicle", "left").withColumn("before", F.coalesce("earlier", "stored"))
    known = F.col("vehicle").isNotNull()
    return compared.groupBy("run_date").agg(
        F.count_if(known & F.col("before").isNull()).alias("inserted"),
        F.count_if(known & (F.col("before") != F.col("row"))).alias("updated"),
        F.count_if(known & (F.col("before") == F.col("row"))).alias("unchanged"),
        F.sum(F.when(known, 0).otherwise(F.col("lines"))).cast("long").alias("quarantined"),
    )


def region_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles whose region changed between the register and their latest landed version."""
    register = read_table(spark, folder, "vehicle_register").select(KEY, F.col("wojewodztwo_kod").alias("from_code"))
    lines = read_lines(spark, folder)
    latest = latest_versions(keyed_lines(lines)).select(KEY, F.col("wojewodztwo_kod").alias("to_code"))
    moved = register.join(latest, KEY).where(~F.col("from_code").eqNullSafe(F.col("to_code")))
    return moved.groupBy("from_code", "to_code").agg(F.count(F.lit(1)).alias("vehicles"))


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which flat fields changed between consecutive landed versions of each vehicle."""
    keyed = keyed_lines(read_lines(spark, folder)).where(F.col(KEY).isNotNull()).withColumnRenamed(KEY, "vehicle")
    # raw lines meet by vehicle once and are sorted once; all else reads them in that order, so a task holds no more than this sort
    order = Window.partitionBy("vehicle").orderBy(*LOAD_ORDER)
    before = [F.lag(c).over(order.orderBy(*LOAD_ORDER, "line_id")).alias(f"_{c}") for c in LOAD_ORDER]
    lines = keyed.select("vehicle", "line_id", *LOAD_ORDER, *before)
    # of equal versions the first has the smallest line_id
    versions = lines.where(" or ".join(f"not {c} <=> _{c}" for c in LOAD_ORDER))
    kept = ["vehicle", "line_id", *LOAD_ORDER]
    fields = sorted(c for c in REGISTER_COLUMNS if c != KEY)
    parsed = flatten_lines(versions, keep=kept, checked=True).select(*kept, F.struct(*fields).alias("cur"))
    paired = parsed.select(
        F.col("vehicle").alias(KEY),
        F.lag("line_id").over(order).alias("from_line_id"),
        F.col("line_id").alias("to_line_id"),
        "cur",
        F.lag("cur").over(order).alias("prev"),
    ).where(F.col("from_line_id").isNotNull())
    changed = F.array_compact(F.array(*[F.when(~F.col(f"cur.{c}").eqNullSafe(F.col(f"prev.{c}")), F.lit(c)) for c in fields]))
    return paired.select(KEY, "from_line_id", "to_line_id", changed.alias("changed_columns")).where(F.size("changed_columns") > 0)


def serving_table_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the register as the serving table and read it back with the declared schema."""
    from fleetline.sinks.serving import publish_serving_table, read_serving_table

    path = f"{storage.new_job_dir(spark, 'serving_table_publish')}/vehicles"
    publish_serving_table(read_table(spark, folder, "vehicle_register"), path)
    return read_serving_table(spark, path).select("id", "marka", "model", "data_pierwszej_rejestracji_w_kraju", "wojewodztwo_kod")
