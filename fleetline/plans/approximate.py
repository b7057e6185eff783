"""Approximate and sampled summaries with stated error bounds.

All use mergeable sketches that Spark combines map-side (HyperLogLog++ for distinct
counts, the Greenwald-Khanna summary behind ``percentile_approx``), so memory per
group is fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetline.functions.text import make_name, valid_production_year
from fleetline.operators.flatten import flatten_lines
from fleetline.plans.reports import active_on
from fleetline.schemas import KEY
from fleetline.sources.tables import read_lines, read_table



def approx_distinct_by_region_make(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles landed per (region, make) with HyperLogLog++.

    At a relative standard deviation of 1%, 5% error is a 5-sigma event.
    """
    lines = read_lines(spark, folder)
    flat = flatten_lines(lines, keep=[]).where(F.col(KEY).isNotNull())
    return flat.groupBy("wojewodztwo_kod", make_name(F.col("marka")).alias("make")).agg(
        F.approx_count_distinct(KEY, rsd).alias("approx_vehicles")
    )


def approx_age_quantiles(spark: SparkSession, folder: str, date: str = "2025-12-31", reference_year: int = 2025, accuracy: int = 10000) -> DataFrame:
    """Approximate 50/90/99% age quantiles of the active fleet per kind (rank error 1/accuracy)."""
    reg = read_table(spark, folder, "vehicle_register").where(active_on(date))
    year = valid_production_year(F.col("rok_produkcji"), 1900, reference_year)
    aged = reg.select("rodzaj_pojazdu", (F.lit(reference_year) - year).alias("age")).where(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.5, 0.9, 0.99], accuracy)
    out = aged.groupBy("rodzaj_pojazdu").agg(F.count("*").alias("vehicles"), q.alias("_q"))
    return out.select("rodzaj_pojazdu", "vehicles", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["q50", "q90", "q99"])])


def heavy_hitter_models(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Models holding at least ``support`` of all vehicles.

    Counts are exact and combined map-side per (make, model); only the grand total (one
    scalar) reaches the driver, and only items above the threshold are returned, so the
    error bound holds with zero count error.
    """
    reg = read_table(spark, folder, "vehicle_register").where(F.col("model").isNotNull())
    reg = reg.withColumn("make", make_name(F.col("marka"))).where(F.col("make").isNotNull() & (F.col("make") != ""))
    counts = reg.groupBy("make", "model").agg(F.count("*").alias("approx_count"))
    total = counts.agg(F.sum("approx_count")).collect()[0][0] or 0
    return counts.where(F.col("approx_count") >= F.lit(total * support)).select("make", "model", "approx_count")


# top bits of the 64-bit sampling key that form the histogram buckets
_BUCKET_SHIFT = 52


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float, seed: int) -> DataFrame:
    """Exactly ceil(fraction * n) rows of every stratum, uniform without replacement.

    Each row gets a seeded hash key; a stratum's sample is its rows with the smallest
    keys. Instead of sorting a whole stratum in one task (a hot stratum may hold a third
    of all rows), keys are bucketed by their top bits: a per-(stratum, bucket) count and
    a running sum over at most 4,096 buckets find the bucket where the quota is reached.
    Rows of earlier buckets are taken outright; only the boundary bucket, about 1/4,096
    of its stratum, is ranked.
    """
    keyed = df.withColumn("_r", F.xxhash64(F.col(key), F.lit(seed))).withColumn("_b", F.shiftright("_r", _BUCKET_SHIFT))
    hist = keyed.groupBy(stratum, "_b").agg(F.count("*").alias("_c"))
    per = Window.partitionBy(stratum)
    upto = per.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.select(
        stratum, "_b", "_c", F.sum("_c").over(upto).alias("_cum"), F.sum("_c").over(per).alias("_n")
    ).withColumn("_k", F.ceil(F.col("_n") * fraction))
    boundary = (
        hist.where(F.col("_cum") >= F.col("_k"))
        .groupBy(stratum)
        .agg(F.min(F.struct("_b", "_cum", "_c", "_n", "_k")).alias("_s"))
        .select(
            stratum,
            F.col("_s._b").alias("_edge"),
            (F.col("_s._k") - (F.col("_s._cum") - F.col("_s._c"))).alias("_need"),
            F.col("_s._n").alias("_n"),
            F.col("_s._k").alias("_k"),
        )
    )
    marked = keyed.join(boundary, keyed[stratum].eqNullSafe(boundary[stratum])).drop(boundary[stratum])
    below = marked.where(F.col("_b") < F.col("_edge"))
    edge = marked.where(F.col("_b") == F.col("_edge"))
    ranked = edge.withColumn("_rank", F.row_number().over(Window.partitionBy(stratum, "_b").orderBy("_r", key)))
    edge_taken = ranked.where(F.col("_rank") <= F.col("_need")).drop("_rank")
    taken = below.unionByName(edge_taken)
    return taken.withColumn("sample_weight", F.col("_n") / F.col("_k")).drop("_r", "_b", "_edge", "_need", "_n", "_k")


def stratified_sample_by_region(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """One percent of each region, exact per-region counts, with weights for scaling back."""
    reg = read_table(spark, folder, "vehicle_register").select(KEY, "wojewodztwo_kod")
    return stratified_sample(reg, "wojewodztwo_kod", KEY, fraction, seed).select(KEY, "wojewodztwo_kod", "sample_weight")
