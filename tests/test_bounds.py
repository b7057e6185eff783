"""Queries without a fixed answer checked against brute force: error bounds, exact counts,
stream results equal to the same counts over the whole table, held-out model accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetline.functions.text import make_name, valid_production_year
from fleetline.operators.flatten import flatten_lines
from fleetline.plans import approximate, estimates, reports
from fleetline.sources.tables import read_table
from fleetline.streaming import landed as streams


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, tables):
    return str(tables / request.param)


def test_approx_distinct_within_bounds(spark, folder):
    got = {(r.wojewodztwo_kod, r.make): r.approx_vehicles for r in approximate.approx_distinct_by_region_make(spark, folder).collect()}
    flat = flatten_lines(read_table(spark, folder, "vehicle_lines"), keep=[]).where(F.col("id").isNotNull())
    exact = {
        (r.wojewodztwo_kod, r.make): r.n
        for r in flat.groupBy("wojewodztwo_kod", make_name(F.col("marka")).alias("make")).agg(F.countDistinct("id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    close = sum(1 for k, n in exact.items() if abs(got[k] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
    assert all(abs(got[k] - n) <= 5 for k, n in exact.items() if n <= 100)


def test_age_quantiles_within_rank_error(spark, folder):
    got = {r.rodzaj_pojazdu: r for r in approximate.approx_age_quantiles(spark, folder).collect()}
    reg = read_table(spark, folder, "vehicle_register").where(reports.active_on("2025-12-31"))
    year = valid_production_year(F.col("rok_produkcji"), 1900, 2025)
    ages = defaultdict(list)
    for r in reg.select("rodzaj_pojazdu", (2025 - year).alias("age")).where(F.col("age").isNotNull()).collect():
        ages[r.rodzaj_pojazdu].append(r.age)
    assert set(got) == set(ages)
    for kind, values in ages.items():
        values.sort()
        n = len(values)
        assert got[kind].vehicles == n
        for q, name in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            v = getattr(got[kind], name)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1, (kind, name, v)


def test_heavy_hitters_threshold(spark, folder):
    got = {(r.make, r.model): r.approx_count for r in approximate.heavy_hitter_models(spark, folder).collect()}
    reg = read_table(spark, folder, "vehicle_register").where(F.col("model").isNotNull()).withColumn("make", make_name(F.col("marka")))
    reg = reg.where(F.col("make").isNotNull() & (F.col("make") != ""))
    exact = Counter({(r.make, r.model): r.n for r in reg.groupBy("make", "model").agg(F.count("*").alias("n")).collect()})
    total = sum(exact.values())
    for item, n in exact.items():
        if n >= 0.01 * total:
            assert item in got and abs(got[item] - n) <= 0.001 * total
        if n < 0.008 * total:
            assert item not in got


def test_stratified_sample_counts_weights_and_seed(spark, folder):
    sample = approximate.stratified_sample_by_region(spark, folder)
    rows = sample.collect()
    sizes = Counter(r.wojewodztwo_kod for r in read_table(spark, folder, "vehicle_register").select("wojewodztwo_kod").collect())
    taken = Counter(r.wojewodztwo_kod for r in rows)
    assert len({r.id for r in rows}) == len(rows)
    for region, n in sizes.items():
        k = math.ceil(0.01 * n)
        assert taken[region] == k
    for r in rows:
        n = sizes[r.wojewodztwo_kod]
        assert r.sample_weight == pytest.approx(n / math.ceil(0.01 * n))
    again = {r.id for r in approximate.stratified_sample_by_region(spark, folder).collect()}
    assert again == {r.id for r in rows}
    other = {r.id for r in approximate.stratified_sample_by_region(spark, folder, seed=7).collect()}
    assert other != again


def test_stream_first_sightings_equal_batch(spark, tables):
    folder = str(tables / "sf0.001")
    got = Counter({(r.reg_date, r.wojewodztwo_kod): r.new_vehicles for r in streams.streaming_daily_registrations(spark, folder).collect()})
    flat = flatten_lines(read_table(spark, folder, "vehicle_lines"), keep=["line_id", "landed_at"]).where(F.col("id").isNotNull())
    first = {}
    for r in flat.select("id", "landed_at", "line_id", "data_pierwszej_rejestracji_w_kraju", "wojewodztwo_kod").collect():
        key = (r.landed_at, r.line_id)
        if r.id not in first or key < first[r.id][0]:
            first[r.id] = (key, (r.data_pierwszej_rejestracji_w_kraju, r.wojewodztwo_kod))
    want = Counter(v[1] for v in first.values())
    assert got == want


def test_stream_hourly_counts_equal_batch(spark, tables):
    folder = str(tables / "sf0.001")
    got = {r.window_start: (r.lines, r.invalid_json, r.null_id, r.files) for r in streams.streaming_quality_counts(spark, folder).collect()}
    lines = read_table(spark, folder, "vehicle_lines")
    flat = flatten_lines(lines, keep=["landed_at", "batch_id", "line"]).withColumn("_v", F.json_object_keys("line").isNotNull())
    want = {
        r.h: (r.n, r.bad, r.noid, r.files)
        for r in flat.groupBy(F.date_trunc("hour", F.col("landed_at")).cast("timestamp").alias("h")).agg(
            F.count("*").alias("n"),
            F.sum(F.when(~F.col("_v"), 1).otherwise(0)).alias("bad"),
            F.sum(F.when(F.col("_v") & F.col("id").isNull(), 1).otherwise(0)).alias("noid"),
            F.countDistinct("batch_id").alias("files"),
        ).collect()
    }
    assert got == want


def test_co2_model_beats_mean_on_held_out_rows(spark, tables):
    register = read_table(spark, str(tables / "sf0.01"), "vehicle_register")
    result = estimates.evaluate_co2(register)
    assert result["n"] > 100 and result["rmse"] < 0.8 * result["baseline_rmse"]


def test_co2_of_electric_vehicles_is_learned_with_their_zeros(spark, tables):
    folder = str(tables / "sf0.01")
    fuel, co2 = F.col("rodzaj_paliwa"), F.col("poziom_emisji_co2")
    motor = estimates.motor_vehicles(read_table(spark, folder, "vehicle_register"))
    electric = motor.where(fuel == "ENERGIA ELEKTRYCZNA")
    learned = estimates.co2_training_set(read_table(spark, folder, "vehicle_register"))
    assert learned.where(fuel == "ENERGIA ELEKTRYCZNA").count() == electric.where(co2.isNotNull()).count()
    assert learned.where((fuel == "BENZYNA") & (co2 == 0)).count() == 0 < motor.where((fuel == "BENZYNA") & (co2 == 0)).count()
    above = electric.where(co2 > 0).agg(F.avg(co2)).first()[0]
    estimated = estimates.co2_imputation(spark, folder).where(fuel == "ENERGIA ELEKTRYCZNA")
    assert estimated.agg(F.median("estimated_co2")).first()[0] < above


def test_fuel_model_beats_majority_on_held_out_rows(spark, tables):
    register = read_table(spark, str(tables / "sf0.01"), "vehicle_register")
    result = estimates.evaluate_fuel(register)
    assert result["n"] > 100 and result["accuracy"] > result["baseline_accuracy"]


def test_fuel_inference_scores_every_motor_vehicle_missing_fuel(spark, tables):
    folder = str(tables / "sf0.01")
    got = estimates.fuel_type_inference(spark, folder)
    missing = estimates.motor_vehicles(read_table(spark, folder, "vehicle_register")).where(F.col("rodzaj_paliwa").isNull())
    assert got.count() == missing.count() > 0
    assert got.where(F.col("predicted_fuel").isNull()).count() == 0


def test_co2_imputation_scores_every_motor_vehicle_missing_co2(spark, tables):
    folder = str(tables / "sf0.01")
    got = estimates.co2_imputation(spark, folder)
    co2 = F.col("poziom_emisji_co2")
    missing = estimates.motor_vehicles(read_table(spark, folder, "vehicle_register")).where(co2.isNull())
    assert got.count() == missing.count() > 0
    assert got.where(F.col("estimated_co2").isNull() | (F.col("estimated_co2") < 0)).count() == 0
