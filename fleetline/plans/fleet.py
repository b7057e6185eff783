"""Reports on the register after all landed files: counts for maps and lookups, survival, and version history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetline import storage
from fleetline.operators.dedup import latest_per_key
from fleetline.operators.flatten import flatten_lines
from fleetline.operators.merge import likely
from fleetline.operators.versions import LOAD_ORDER, keyed_lines
from fleetline.plans.dictionaries import region_code_lookup
from fleetline.plans.loads import RegisterLoader, merged_register
from fleetline.schemas import KEY, REGION, REGISTER_COLUMNS, VERSION_COLUMNS
from fleetline.sources.tables import read_lines, read_table


def fleet_by_region_county_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles per region and county after all landed files are merged; nulls form their own groups."""
    return merged_register(spark, folder).groupBy("wojewodztwo_kod", "rejestracja_powiat").agg(F.count("*").alias("vehicles"))


def region_map(spark: SparkSession, folder: str) -> DataFrame:
    """The fleet at each region's coordinates. Vehicles whose region has none keep a row without a place."""
    registered = F.count(F.when(F.col("data_wyrejestrowania_pojazdu").isNull(), 1))
    fleet = merged_register(spark, folder).groupBy(F.col("wojewodztwo_kod").alias("code")).agg(F.count("*").alias("vehicles"), registered.alias("registered"))
    places = region_code_lookup(spark, folder)
    joined = places.join(fleet, F.col("region_code") == F.col("code"), "full")
    place = ["name", "capital_city", "voivodeship_central_lat", "voivodeship_central_long"]
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("vehicles", "registered")]
    return joined.select(F.coalesce("region_code", "code").alias("region_code"), *place, *counts)


def observed_ages(register: DataFrame, on: dt.date) -> DataFrame:
    """Vehicles of each kind per age reached by a date (``n``), and how many of them had left by then (``gone``)."""
    start, left = F.col("data_pierwszej_rejestracji_w_kraju"), F.col("data_wyrejestrowania_pojazdu")
    gone = F.coalesce(left <= F.lit(on), F.lit(False))
    end = F.when(gone, left).otherwise(F.lit(on))
    seen = register.where((start <= F.lit(on)) & (end >= start))
    age = F.floor(F.datediff(end, start) / 365.25).cast("int").alias("age")
    return seen.groupBy("rodzaj_pojazdu", age).agg(F.count("*").alias("n"), F.count(F.when(gone, 1)).alias("gone"))


def survival_curve(counts: DataFrame) -> DataFrame:
    """The share still registered at every age, from the result of ``observed_ages``."""
    ages = counts.groupBy("rodzaj_pojazdu").agg(F.max("age").alias("oldest")).select("rodzaj_pojazdu", F.explode(F.sequence(F.lit(0), "oldest")).alias("age"), F.lit(0).alias("n"), F.lit(0).alias("gone"))
    every = counts.unionByName(ages).groupBy("rodzaj_pojazdu", "age").agg(F.sum("n").alias("n"), F.sum("gone").alias("deregistered"))
    kind = Window.partitionBy("rodzaj_pojazdu")
    at_risk = every.withColumn("at_risk", F.sum("n").over(kind.orderBy(F.desc("age"))))
    stayed = F.product(1 - F.col("deregistered") / F.col("at_risk")).over(kind.orderBy("age"))
    return at_risk.select("rodzaj_pojazdu", "age", "at_risk", "deregistered", stayed.alias("survival"))


def vehicle_survival(spark: SparkSession, folder: str, on: dt.date = dt.date(2026, 8, 31)) -> DataFrame:
    """Share of each vehicle kind still registered at every age (Kaplan-Meier), as seen on a date.

    Vehicles still registered then count as at risk up to the age they have reached. The register is reduced to one
    row per kind and age first, so the running sums see about a hundred rows a kind.
    """
    return survival_curve(observed_ages(read_table(spark, folder, "vehicle_register"), on))


def fleet_projection(spark: SparkSession, folder: str, on: dt.date = dt.date(2026, 8, 31), years: int = 10) -> DataFrame:
    """How many of the vehicles registered on a date will still be in each of the next ``years``, if they last as others of their kind did.

    Beyond the greatest age seen of a kind none leaves any more. The register is read once, down to one row per kind and age.
    """
    job = storage.new_job_dir(spark, "fleet_projection")
    observed_ages(read_table(spark, folder, "vehicle_register"), on).write.parquet(job)
    counts = spark.read.parquet(job)
    by_age = F.array_sort(F.collect_list(F.struct("age", "survival")))
    curves = survival_curve(counts).groupBy("rodzaj_pojazdu").agg(F.transform(by_age, lambda x: x["survival"]).alias("share"))
    here = counts.where("n > gone").join(curves.withColumnRenamed("rodzaj_pojazdu", "kind"), F.col("rodzaj_pojazdu").eqNullSafe(F.col("kind")))
    ahead = here.select("*", F.explode(F.sequence(F.lit(0), F.lit(years))).alias("years_ahead"))
    then = F.get("share", F.least(F.col("age") + F.col("years_ahead"), F.size("share") - 1))
    expected = F.sum((F.col("n") - F.col("gone")) * then / F.get("share", F.col("age")))
    return ahead.groupBy("rodzaj_pojazdu", "years_ahead").agg(expected.alias("expected"))


def used_vehicle_market(spark: SparkSession, folder: str) -> DataFrame:
    """Re-registrations per month and region beside first registrations.

    A vehicle's re-registration counts once, with the region and first registration that the last version showing it has, so
    repeated lines change nothing. Only the four columns that matter of the register and the lines take part.
    """
    first, last = "data_pierwszej_rejestracji_w_kraju", "data_ostatniej_rejestracji_w_kraju"
    columns = [KEY, first, last, REGION]
    register = read_table(spark, folder, "vehicle_register").select(*columns, *[F.lit(None).cast(t).alias(c) for c, t in zip(LOAD_ORDER, ("date", "date", "string"))])
    landed = flatten_lines(read_lines(spark, folder), keep=LOAD_ORDER).select(*columns, *LOAD_ORDER).where(F.col(KEY).isNotNull())
    # register rows have no run, which ranks lowest
    versions = register.unionByName(landed)
    again = latest_per_key(versions.where(F.col(last) > F.col(first)), [KEY, last], list(LOAD_ORDER))
    merged = latest_per_key(versions, [KEY], list(LOAD_ORDER))
    years = F.datediff(last, first) / 365.25
    event = lambda df, day, kind, value: df.where(F.col(day).isNotNull()).select(F.trunc(day, "month").alias("month"), REGION, F.lit(kind).alias("kind"), value.alias("years"))
    events = event(again, last, "again", years).union(event(merged, first, "new", F.lit(None).cast("double")))
    count = lambda kind: F.count_if(F.col("kind") == kind)
    return events.groupBy("month", REGION).agg(count("again").alias("reregistered"), F.avg("years").alias("avg_years"), count("new").alias("first_registered"))


def _version_parts(register: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The version history in two parts: vehicles that may have landed lines, and those that surely have none and thus one version."""
    keyed = keyed_lines(lines).where(F.col(KEY).isNotNull()).select(KEY, *LOAD_ORDER)
    runs = latest_per_key(keyed, [KEY, "run_date"], ["window_to", "line"])
    landed = flatten_lines(runs.drop(KEY), keep=["run_date"], checked=True).select(*REGISTER_COLUMNS, "run_date")
    never = F.lit(None).cast("date")
    first = likely(register.select(*REGISTER_COLUMNS), keyed)
    by_run = Window.partitionBy(KEY).orderBy(F.col("run_date").asc_nulls_first())
    state = F.struct(*REGISTER_COLUMNS)
    met = first.where("_likely").select(*REGISTER_COLUMNS, never.alias("run_date"))
    states = met.unionByName(landed).withColumn("_same", state.eqNullSafe(F.lag(state).over(by_run)))
    versions = states.where(~F.col("_same")).select(
        *REGISTER_COLUMNS, F.row_number().over(by_run).alias("version_no"), F.col("run_date").alias("valid_from"), F.lead("run_date").over(by_run).alias("valid_to")
    )
    rest = first.where("not _likely").select(*REGISTER_COLUMNS, F.lit(1).alias("version_no"), never.alias("valid_from"), never.alias("valid_to"))
    return versions, rest


def version_history(register: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct version of each vehicle: the 71 columns with ``version_no``, ``valid_from`` and ``valid_to``.

    A run's last version of a vehicle opens a new row only if a value differs from the state before it. Vehicles
    without landed lines have one version and take no part in the comparison.
    """
    versions, rest = _version_parts(register, lines)
    return versions.unionByName(rest)


def write_version_history(register: DataFrame, lines: DataFrame, path: str) -> None:
    """Write every version of each vehicle, all 71 columns, in one folder for each month in which versions ended (``ended``).

    Versions still valid have a null ``ended``. What was valid on a date lies only in that folder and in those of the month of
    the date and later ones, so the older the history grows, the less of it a recent date needs. Vehicles without landed
    lines all go into one folder, so they are written as they are read.
    """
    versions, rest = _version_parts(register, lines)
    versions.select("*", F.trunc("valid_to", "month").alias("ended")).hint("rebalance", "ended").write.partitionBy("ended").parquet(path)
    rest.select("*", F.lit(None).cast("date").alias("ended")).write.mode("append").partitionBy("ended").parquet(path)


def as_of(history: DataFrame, on: dt.date) -> DataFrame:
    """The register as it stood at the end of a date, from a written version history. Register rows without a date count as always there."""
    kept = F.col("ended").isNull() | (F.col("ended") >= F.lit(on.replace(day=1)))
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(on))) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(on)))
    return history.where(kept & valid).select(*REGISTER_COLUMNS)


def register_as_of(spark: SparkSession, folder: str, on: dt.date = dt.date(2026, 10, 15)) -> DataFrame:
    """The register as all runs up to a date had left it, read from the version history that this writes first."""
    path = f"{storage.new_job_dir(spark, 'register_as_of')}/history"
    write_version_history(read_table(spark, folder, "vehicle_register"), read_lines(spark, folder), path)
    return as_of(spark.read.parquet(path), on).select(*VERSION_COLUMNS)


def vehicle_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full version history, so that the register can be read as of any date, and return its main columns."""
    path = f"{storage.new_job_dir(spark, 'vehicle_version_history')}/history"
    write_version_history(read_table(spark, folder, "vehicle_register"), read_lines(spark, folder), path)
    shown = ["marka", "rodzaj_paliwa", "wojewodztwo_kod", "wlasciciel_wojewodztwo_kod", "data_wyrejestrowania_pojazdu"]
    return spark.read.parquet(path).select(KEY, "version_no", "valid_from", "valid_to", *shown)


def pending_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the files that no completed load covers, and say what became of each vehicle in them.

    The outcome is ``inserted``, ``replaced``, or ``kept`` where the live version is as late or later.
    """
    lines = read_lines(spark, folder)
    done = read_table(spark, folder, "ingest_log").where("status = 'done'").select("batch_id").distinct()
    loader = RegisterLoader(spark, storage.new_job_dir(spark, "pending_files_load"))
    loader.bootstrap(read_table(spark, folder, "vehicle_register"))
    loader.apply(lines.join(F.broadcast(done), "batch_id", "left_semi"))
    shown = ["marka", "rodzaj_paliwa", REGION, "data_wyrejestrowania_pojazdu"]
    # the files of this state stay as they are when the load writes others
    before, known = loader.read().select(KEY), loader.stamps(shown).select(KEY, F.struct(*LOAD_ORDER).alias("_known"), F.struct(*shown).alias("_kept"))
    brought = f"{loader.job_dir}/changes/v{loader.register.versions.next_number():06d}"
    loader.apply(lines)
    changes = spark.read.parquet(brought)
    asked = changes.select(KEY, F.struct(*LOAD_ORDER).alias("_new"), F.struct(*shown).alias("_brought"))
    live = likely(before, asked).where("_likely").select(KEY, F.lit(True).alias("_live"))
    newer = F.col("_known").isNull() | (F.col("_new") > F.col("_known"))
    outcome = F.when(F.col("_live").isNull(), "inserted").when(newer, "replaced").otherwise("kept")
    # the register holds one of two versions now, so it need not be read again; a load compares with runs from its own first one on
    first = changes.agg(F.min("run_date")).first()[0]
    stayed = (F.col("_known.run_date") >= F.lit(first)) & (F.col("_new") < F.col("_known"))
    after = F.when(stayed, F.col("_kept")).otherwise(F.col("_brought"))
    outcomes = asked.join(live, KEY, "left").join(known, KEY, "left").select(KEY, outcome.alias("outcome"), after.alias("_after")).select(KEY, "outcome", "_after.*")
    # as a folder name, an empty region code is stored as null
    return outcomes.withColumn(REGION, F.nullif(REGION, F.lit("")))
