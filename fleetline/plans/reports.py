"""Fleet reports over the vehicle register.

All are single-pass aggregations with map-side partial aggregation; windows only ever
run over already-aggregated rows (per year, per make), never over vehicles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetline.functions.text import make_name, valid_production_year
from fleetline.sources.tables import read_table

ELECTRIC = "ENERGIA ELEKTRYCZNA"
LPG = "GAZ PŁYNNY (PROPAN-BUTAN)"
PASSENGER_CAR = "SAMOCHÓD OSOBOWY"
TRAILER_KINDS = ("PRZYCZEPA", "NACZEPA")


def _register(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vehicle_register")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _days(a: Column, b: Column) -> Column:
    return F.datediff(a, b)


def active_on(date: str) -> Column:
    """Registered on ``date``: first registered on or before it and not deregistered by then."""
    d = F.lit(date).cast("date")
    first = F.col("data_pierwszej_rejestracji_w_kraju")
    dereg = F.col("data_wyrejestrowania_pojazdu")
    return F.coalesce(first <= d, F.lit(False)) & (dereg.isNull() | (dereg > d))


def deregistrations_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Deregistrations per year and reason with the average years vehicles were registered."""
    reg = _register(spark, folder).where(F.col("data_wyrejestrowania_pojazdu").isNotNull())
    span = _days(F.col("data_wyrejestrowania_pojazdu"), F.col("data_pierwszej_rejestracji_w_kraju")) / 365.25
    return reg.groupBy(F.year("data_wyrejestrowania_pojazdu").alias("dereg_year"), "przyczyna_wyrejestrowania_pojazdu").agg(
        F.count("*").alias("vehicles"), F.avg(span).alias("avg_years_registered")
    )


def owner_region_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per registration region: how often the owner lives in another region, and where most."""
    reg = _register(spark, folder).where(F.col("wojewodztwo_kod").isNotNull() & F.col("wlasciciel_wojewodztwo_kod").isNotNull())
    totals = reg.groupBy("wojewodztwo_kod").agg(
        F.count("*").alias("vehicles"), _count_if(F.col("wojewodztwo_kod") != F.col("wlasciciel_wojewodztwo_kod")).alias("other_owner")
    )
    pairs = (
        reg.where(F.col("wojewodztwo_kod") != F.col("wlasciciel_wojewodztwo_kod"))
        .groupBy("wojewodztwo_kod", "wlasciciel_wojewodztwo_kod")
        .agg(F.count("*").alias("n"))
    )
    top = pairs.groupBy("wojewodztwo_kod").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("wlasciciel_wojewodztwo_kod").alias("code"))).getField("code").alias("top_owner_code")
    )
    out = totals.join(top, "wojewodztwo_kod", "left")
    return out.select(
        "wojewodztwo_kod", "vehicles", "other_owner", (F.col("other_owner") / F.col("vehicles")).alias("share"), "top_owner_code"
    )


def co2_by_fuel_region(spark: SparkSession, folder: str) -> DataFrame:
    """Declared CO2 statistics per region and fuel."""
    reg = _register(spark, folder).where(F.col("poziom_emisji_co2") > 0)
    co2 = F.col("poziom_emisji_co2")
    return reg.groupBy("wojewodztwo_kod", "rodzaj_paliwa").agg(
        F.count("*").alias("vehicles"), F.avg(co2).alias("avg_co2"), F.min(co2).alias("min_co2"), F.max(co2).alias("max_co2")
    )


def import_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Share of imported vehicles per region and how long imports were registered abroad."""
    reg = _register(spark, folder).where(F.col("pochodzenie_pojazdu").isNotNull())
    imported = F.col("pochodzenie_pojazdu").contains("IMPORT")
    abroad = _days(F.col("data_pierwszej_rejestracji_w_kraju"), F.col("data_rejestracji_za_granica"))
    return reg.groupBy("wojewodztwo_kod").agg(
        F.count("*").alias("vehicles"),
        _count_if(imported).alias("imported"),
        (_count_if(imported) / F.count("*")).alias("share"),
        F.avg(F.when(imported & (abroad >= 0), abroad / 365.25)).alias("avg_years_abroad"),
    )


def alternative_fuel_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Electric, hybrid and LPG first registrations per year with the cumulative electric count."""
    reg = _register(spark, folder).where(F.col("data_pierwszej_rejestracji_w_kraju").isNotNull())
    fuel, alt = F.col("rodzaj_paliwa"), F.col("paliwo_alt_1")
    electric = F.coalesce(fuel == ELECTRIC, F.lit(False))
    yearly = reg.groupBy(F.year("data_pierwszej_rejestracji_w_kraju").alias("reg_year")).agg(
        F.count("*").alias("vehicles"),
        _count_if(electric).alias("electric"),
        _count_if((alt == ELECTRIC) & ~electric).alias("hybrid"),
        _count_if(alt == LPG).alias("lpg"),
    )
    # one row per year: a single-partition window over at most a few hundred rows
    running = Window.orderBy("reg_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.withColumn("electric_cumulative", F.sum("electric").over(running).cast("long"))


def power_mass_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Average power, mass and power-to-mass ratio per vehicle category."""
    reg = _register(spark, folder)
    power, mass = F.col("moc_netto_silnika"), F.col("masa_wlasna")
    return reg.groupBy("kategoria_pojazdu").agg(
        F.count("*").alias("vehicles"),
        F.avg(power).alias("avg_power_kw"),
        F.avg(F.when(mass > 0, mass)).alias("avg_mass_kg"),
        F.avg(F.when(mass > 0, power / (mass / 1000.0))).alias("avg_kw_per_tonne"),
    )


def county_top_make(spark: SparkSession, folder: str) -> DataFrame:
    """The leading make of every county and its share of the county's vehicles.

    Counted per (region, county, make) first; the leader is then a min over a struct,
    another aggregation, so no group of vehicles is ever sorted.
    """
    reg = _register(spark, folder).where(F.col("rejestracja_powiat").isNotNull()).withColumn("make", make_name(F.col("marka")))
    reg = reg.where(F.col("make").isNotNull() & (F.col("make") != ""))
    per_make = reg.groupBy("wojewodztwo_kod", "rejestracja_powiat", "make").agg(F.count("*").alias("n"))
    best = per_make.groupBy("wojewodztwo_kod", "rejestracja_powiat").agg(
        F.sum("n").cast("long").alias("vehicles"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("make").alias("make"))).alias("_b"),
    )
    return best.select(
        "wojewodztwo_kod",
        "rejestracja_powiat",
        "vehicles",
        F.col("_b.make").alias("top_make"),
        (-F.col("_b.neg")).cast("long").alias("top_make_vehicles"),
        ((-F.col("_b.neg")) / F.col("vehicles")).alias("share"),
    )


def trailer_capacity_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Trailer and semi-trailer fleet per region with total permitted payload."""
    kind = F.col("rodzaj_pojazdu")
    reg = _register(spark, folder).where(kind.startswith(TRAILER_KINDS[0]) | kind.startswith(TRAILER_KINDS[1]))
    return reg.groupBy("wojewodztwo_kod").agg(
        F.count("*").alias("trailers"),
        _count_if(F.col("data_wyrejestrowania_pojazdu").isNull()).alias("registered"),
        F.coalesce(F.sum(F.col("dopuszczalna_ladownosc").cast("long")), F.lit(0)).cast("long").alias("total_payload_kg"),
        F.avg("liczba_osi").alias("avg_axles"),
    )


def fleet_snapshot_by_year_end(spark: SparkSession, folder: str, first_year: int = 1990, last_year: int = 2025) -> DataFrame:
    """Fleet per vehicle kind at each year end, with that year's registrations and deregistrations.

    One scan counts vehicles per kind, registration year and deregistration year; everything else
    comes from those counts, whose number depends on the years and kinds, not on the fleet.
    """
    first = F.year("data_pierwszej_rejestracji_w_kraju")
    dereg = F.year("data_wyrejestrowania_pojazdu")
    counts = _register(spark, folder).groupBy("rodzaj_pojazdu", first.alias("first"), dereg.alias("dereg")).agg(F.count("*").alias("n"))
    # active at the end of year Y <=> first <= Y < dereg; a vehicle deregistered in an
    # earlier year than it was registered is never active
    live = F.when(F.col("first").isNotNull() & (F.col("dereg").isNull() | (F.col("dereg") >= F.col("first"))), F.col("n")).otherwise(0)
    none = F.lit(0).cast("long")
    joined = F.struct(F.col("first").alias("year"), live.alias("change"), F.col("n").alias("registered"), none.alias("deregistered"))
    left = F.struct(F.col("dereg").alias("year"), (-live).alias("change"), none.alias("registered"), F.col("n").alias("deregistered"))
    events = counts.select("rodzaj_pojazdu", F.explode(F.array(joined, left)).alias("e")).where("e.year is not null")
    by_year = events.groupBy("rodzaj_pojazdu", "e.year").agg(*[F.sum(f"e.{c}").alias(c) for c in ("change", "registered", "deregistered")])
    # a kind has one entry per calendar year at most
    kinds = by_year.groupBy("rodzaj_pojazdu").agg(F.collect_list(F.struct("year", "change", "registered", "deregistered")).alias("entries"))
    grid = kinds.select("rodzaj_pojazdu", "entries", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))

    def total(name: str, counted: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.filter("entries", counted), none, lambda n, e: n + e[name])

    out = grid.select(
        F.col("year").cast("int").alias("year"),
        "rodzaj_pojazdu",
        total("change", lambda e: e["year"] <= F.col("year")).alias("active"),
        total("registered", lambda e: e["year"] == F.col("year")).alias("registered_in_year"),
        total("deregistered", lambda e: e["year"] == F.col("year")).alias("deregistered_in_year"),
    )
    return out.where((F.col("active") > 0) | (F.col("registered_in_year") > 0) | (F.col("deregistered_in_year") > 0))


def engine_size_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger cars by displacement band and fuel, with average power."""
    reg = _register(spark, folder).where((F.col("rodzaj_pojazdu") == PASSENGER_CAR) & F.col("pojemnosc_skokowa_silnika").isNotNull())
    v = F.col("pojemnosc_skokowa_silnika")
    band = (
        F.when(v <= 0, "none")
        .when(v <= 1000, "1-1000")
        .when(v <= 1400, "1001-1400")
        .when(v <= 1800, "1401-1800")
        .when(v <= 2500, "1801-2500")
        .otherwise("2501+")
    )
    return reg.groupBy(band.alias("band"), "rodzaj_paliwa").agg(F.count("*").alias("vehicles"), F.avg("moc_netto_silnika").alias("avg_power_kw"))


def data_entry_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days between the latest registration and data entry, per region."""
    reg = _register(spark, folder).where(F.col("data_wprowadzenia_danych").isNotNull() & F.col("data_ostatniej_rejestracji_w_kraju").isNotNull())
    lag = _days(F.col("data_wprowadzenia_danych"), F.col("data_ostatniej_rejestracji_w_kraju"))
    return reg.groupBy("wojewodztwo_kod").agg(
        F.count("*").alias("vehicles"), F.avg(lag).alias("avg_lag_days"), F.max(lag).cast("int").alias("max_lag_days"), _count_if(lag < 0).alias("negative_lag")
    )


def make_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Makes spelled more than one raw way, with their spellings and counts."""
    reg = _register(spark, folder).withColumn("make", make_name(F.col("marka"))).where(F.col("make").isNotNull() & (F.col("make") != ""))
    spellings = reg.groupBy("make", "marka").agg(F.count("*").alias("n"))
    out = spellings.groupBy("make").agg(
        F.array_sort(F.collect_list("marka")).alias("spellings"),
        F.sum("n").cast("long").alias("vehicles"),
        (F.sum(F.when(F.col("marka") == F.col("make"), F.col("n")).otherwise(0)) / F.sum("n")).alias("canonical_share"),
        F.count("*").alias("_k"),
    )
    return out.where(F.col("_k") >= 2).drop("_k")


def registrations_by_region_county_month(spark: SparkSession, folder: str) -> DataFrame:
    """First registrations by region, county and month with region and grand subtotals."""
    reg = _register(spark, folder).where(F.col("data_pierwszej_rejestracji_w_kraju").isNotNull())
    reg = reg.withColumn("month", F.trunc("data_pierwszej_rejestracji_w_kraju", "month"))
    rolled = reg.rollup("wojewodztwo_kod", "rejestracja_powiat", "month").agg(
        F.count("*").alias("vehicles"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("level"), "wojewodztwo_kod", "rejestracja_powiat", "month", "vehicles")


def make_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Market share of each car make among passenger cars first registered each year."""
    reg = _register(spark, folder).where((F.col("rodzaj_pojazdu") == PASSENGER_CAR) & F.col("data_pierwszej_rejestracji_w_kraju").isNotNull())
    reg = reg.withColumn("make", make_name(F.col("marka"))).where(F.col("make").isNotNull() & (F.col("make") != ""))
    counts = reg.groupBy(F.year("data_pierwszej_rejestracji_w_kraju").alias("reg_year"), "make").agg(F.count("*").alias("vehicles"))
    totals = counts.groupBy("reg_year").agg(F.sum("vehicles").alias("_t"))
    return counts.join(totals, "reg_year").select("reg_year", "make", "vehicles", (F.col("vehicles") / F.col("_t")).alias("share"))


def top_models_per_make(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` most registered models of each make, ties kept (a top-k report)."""
    reg = _register(spark, folder).where(F.col("model").isNotNull()).withColumn("make", make_name(F.col("marka")))
    reg = reg.where(F.col("make").isNotNull() & (F.col("make") != ""))
    counts = reg.groupBy("make", "model").agg(F.count("*").alias("vehicles"))
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy("make").orderBy(F.desc("vehicles"))).cast("int"))
    return ranked.where(F.col("rank") <= k).select("make", "model", "vehicles", "rank")


def fuel_mix_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel mix of first registrations per year with the change against the year before."""
    reg = _register(spark, folder).where(F.col("data_pierwszej_rejestracji_w_kraju").isNotNull())
    counts = reg.groupBy(F.year("data_pierwszej_rejestracji_w_kraju").alias("reg_year"), "rodzaj_paliwa").agg(F.count("*").alias("vehicles"))
    totals = counts.groupBy("reg_year").agg(F.sum("vehicles").alias("_t"))
    prev = counts.select((F.col("reg_year") + 1).alias("_py"), F.col("rodzaj_paliwa").alias("_pf"), F.col("vehicles").alias("prev_vehicles"))
    cur = counts.join(totals, "reg_year")
    joined = cur.join(prev, (F.col("reg_year") == F.col("_py")) & F.col("rodzaj_paliwa").eqNullSafe(F.col("_pf")), "left")
    return joined.select(
        "reg_year",
        "rodzaj_paliwa",
        "vehicles",
        (F.col("vehicles") / F.col("_t")).alias("share"),
        "prev_vehicles",
        (F.col("vehicles") - F.col("prev_vehicles")).alias("change"),
    )


def active_fleet_on_date(spark: SparkSession, folder: str, date: str = "2025-12-31") -> DataFrame:
    """Registered fleet per region on a date, with deregistered and later-registered counts."""
    reg = _register(spark, folder)
    d = F.lit(date).cast("date")
    return reg.groupBy("wojewodztwo_kod").agg(
        _count_if(active_on(date)).alias("active"),
        _count_if(F.col("data_wyrejestrowania_pojazdu") <= d).alias("deregistered"),
        _count_if(F.col("data_pierwszej_rejestracji_w_kraju") > d).alias("later"),
    )


def fleet_age_profile(spark: SparkSession, folder: str, date: str = "2025-12-31", reference_year: int = 2025) -> DataFrame:
    """Age profile of the active fleet per kind: mean, median and 90th percentile age.

    Exact quantiles from an age histogram: ages are counted per (kind, age) first, so
    the quantile step sees at most ~125 rows per kind however large the fleet is.
    """
    reg = _register(spark, folder).where(active_on(date))
    year = valid_production_year(F.col("rok_produkcji"), 1900, reference_year)
    aged = reg.select("rodzaj_pojazdu", (F.lit(reference_year) - year).alias("age"))
    hist = aged.groupBy("rodzaj_pojazdu", "age").agg(F.count("*").alias("n"))
    w = Window.partitionBy("rodzaj_pojazdu").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = hist.where(F.col("age").isNotNull())
    cum = known.select("rodzaj_pojazdu", "age", "n", F.sum("n").over(w).alias("cum"), F.sum("n").over(Window.partitionBy("rodzaj_pojazdu")).alias("tot"))
    quant = cum.groupBy("rodzaj_pojazdu").agg(
        (F.sum(F.col("age") * F.col("n")) / F.sum("n")).alias("mean_age"),
        F.min(F.when(F.col("cum") * 2 >= F.col("tot"), F.col("age"))).cast("int").alias("median_age"),
        F.min(F.when(F.col("cum") * 10 >= F.col("tot") * 9, F.col("age"))).cast("int").alias("p90_age"),
    )
    totals = hist.groupBy("rodzaj_pojazdu").agg(
        F.sum("n").cast("long").alias("vehicles"), F.sum(F.when(F.col("age").isNull(), F.col("n")).otherwise(0)).cast("long").alias("unknown_age")
    )
    return totals.join(quant, totals["rodzaj_pojazdu"].eqNullSafe(quant["rodzaj_pojazdu"]), "left").select(
        totals["rodzaj_pojazdu"], "vehicles", "unknown_age", "mean_age", "median_age", "p90_age"
    )
