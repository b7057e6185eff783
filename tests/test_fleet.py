"""Loads that don't depend on order, typing of odd records, and the reports on the merged register."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetline import storage
from fleetline.operators.flatten import flatten_lines
from fleetline.operators.validation import validate_lines
from fleetline.plans import fleet, loads
from fleetline.plans.loads import RegisterLoader
from fleetline.schemas import REGISTER_COLUMNS, VERSION_COLUMNS, register_schema
from fleetline.sinks.bronze import land_slices
from fleetline.sources.tables import read_table
from rowcompare import same


def rows(df):
    return [tuple(r) for r in df.select(*VERSION_COLUMNS).collect()]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, tables):
    return str(tables / request.param)


def test_late_old_files_change_nothing(spark, folder):
    register = read_table(spark, folder, "vehicle_register")
    lines = read_table(spark, folder, "vehicle_lines").where("pipeline = 'current'")
    once, backwards = (RegisterLoader(spark, storage.new_job_dir(spark, f"test_{n}")) for n in ("once", "backwards"))
    once.bootstrap(register)
    whole = {r.batch_id: r.affected for r in once.apply(lines).collect()}
    backwards.bootstrap(register)
    affected = {}
    runs = sorted((r.run_date for r in lines.select("run_date").distinct().collect()), reverse=True)
    for part in (runs[:1], runs[1:3], runs[3:]):
        affected |= {r.batch_id: r.affected for r in backwards.apply(lines.where(F.col("run_date").isin(part))).collect()}
    assert same(rows(once.read()), rows(backwards.read()))
    assert affected == whole


def test_a_second_call_goes_on_in_the_same_folder(spark, tables):
    folder = str(tables / "sf0.001")
    job = storage.new_job_dir(spark, "test_resume")
    first = rows(loads.rolling_ingest(spark, folder, job_dir=job))
    files = set(storage.list_dirs(spark, f"{job}/register"))
    assert same(first, rows(loads.rolling_ingest(spark, folder, job_dir=job)))
    assert set(storage.list_dirs(spark, f"{job}/register")) == files


def test_odd_records(spark):
    lines = [
        '{"id":"3"}{"id":"33"}',
        '{"id":1.50,"attributes":{"marka":{"x":1},"model":"{a}","typ":1e3,"rodzaj-paliwa":[1],"rok-produkcji":-1.50}}',
        '{"id":true}',
        '{"id":{"a":1}}',
        '{"id":"5"}]',
        '{"id":"1.5","attributes":{"marka":"1.50"}} ',
        '{"id":"12.5","attributes":{"id":7}}',
        '{"id":1e400,"attributes":{"marka":"x: {","model":"[1]","typ":false}}',
        '{"id":"1"},"end":0}',
        '{"id":"true","attributes":{"marka":"a\\"b: 5","model":[{"id":5}]}}',
    ]
    df = spark.createDataFrame([(i, line, "02") for i, line in enumerate(lines)], "line_id int, line string, region_arg string")
    flat = flatten_lines(df).orderBy("line_id").select("id", "marka", "model", "typ_attr", "rodzaj_paliwa", "rok_produkcji").collect()
    none = (None,) * 6
    assert [tuple(r) for r in flat] == [none, ("1.50", None, "{a}", "1e3", None, "-1.50"), ("true", *none[1:]), none, none, ("1.5", "1.50", *none[2:]), ("12.5", *none[1:]), ("1e400", "x: {", "[1]", "false", None, None), none, ("true", 'a"b: 5', *none[2:])]
    checked = validate_lines(df, ["line_id"]).orderBy("line_id").select("valid_json", "has_id", "bad_fields").collect()
    assert [tuple(r) for r in checked] == [(False, False, []), (True, True, ["marka", "rodzaj_paliwa"]), (True, False, []), (True, False, ["id"]), (False, False, []), (True, True, []), (True, True, []), (True, True, []), (False, False, []), (True, True, ["model"])]


def test_slice_that_became_empty_loses_its_lines(spark):
    def page(data):
        body = json.dumps({"data": data, "links": {}})
        return spark.createDataFrame([(1, 1, "u?data-od=1", "02", "20260101", "20260102", 200, dt.datetime(2026, 1, 1), body)], "batch_id long, page_id long, page_url string, region_arg string, date_from string, date_to string, http_status int, fetched_at timestamp, body string")

    path = f"{storage.new_job_dir(spark, 'test_empty_slice')}/bronze"
    land_slices(spark, page([{"id": "1"}]), path)
    assert spark.read.text(path).count() == 1
    land_slices(spark, page([]), path)
    assert spark.read.schema("value string").text(path).count() == 0


def test_counts_add_up_to_the_merged_register(spark, folder):
    merged = loads.merged_register(spark, folder).collect()
    counties = {}
    for r in merged:
        key = (r.wojewodztwo_kod, r.rejestracja_powiat)
        counties[key] = counties.get(key, 0) + 1
    assert {tuple(r)[:2]: r.vehicles for r in fleet.fleet_by_region_county_latest(spark, folder).collect()} == counties
    regions = {}
    for (code, _), n in counties.items():
        regions[code] = regions.get(code, 0) + n
    places = fleet.region_map(spark, folder).collect()
    # a place without a code has no vehicles; vehicles without one have a row of their own
    wanted = lambda r: 0 if r.region_code is None and r.capital_city is not None else regions.get(r.region_code, 0)
    assert all(r.vehicles == wanted(r) for r in places)
    assert {r.region_code for r in places} >= set(regions)


def test_history_ends_in_the_merged_register(spark, folder):
    history = fleet.version_history(read_table(spark, folder, "vehicle_register"), read_table(spark, folder, "vehicle_lines")).cache()
    last = history.where("valid_to is null").select(*REGISTER_COLUMNS)
    assert same([tuple(r) for r in last.collect()], [tuple(r) for r in loads.merged_register(spark, folder).collect()])
    versions = {}
    for r in history.orderBy("id", "version_no").collect():
        versions.setdefault(r.id, []).append(r)
    for own in versions.values():
        assert [r.version_no for r in own] == list(range(1, len(own) + 1))
        assert [r.valid_to for r in own[:-1]] == [r.valid_from for r in own[1:]]
        assert all(tuple(a)[:71] != tuple(b)[:71] for a, b in zip(own, own[1:]))


def test_pending_files_do_not_bring_old_versions_back(spark, folder):
    got = fleet.pending_files_load(spark, folder)
    merged = loads.merged_register(spark, folder).select("id", "marka", "rodzaj_paliwa", "wojewodztwo_kod", "data_wyrejestrowania_pojazdu")
    assert got.drop("outcome").exceptAll(merged).count() == 0
    known = {r.id for r in read_table(spark, folder, "vehicle_register").select("id").collect()}
    assert all(r.id not in known for r in got.where("outcome = 'inserted'").collect())


def test_outcomes_are_told_without_reading_the_new_register(spark):
    # made-up vehicles and lines: file 1 is loaded, file 2 pending
    folder = storage.new_job_dir(spark, "test_pending")
    line = lambda id, marka, region="02": json.dumps({"id": id, "attributes": {"marka": marka, "wojewodztwo-kod": region}})
    day = lambda n: n and dt.date(2026, 9, n)
    sent = [(1, 5, line("2", "B")), (1, 5, line("3", "B")), (1, None, line("4", "Z")), (1, 2, line("6", "B"))]
    sent += [(2, 3, line("1", "C", "")), (2, 3, line("2", "C")), (2, 6, line("3", None)), (2, None, line("4", "C")), (2, 3, line("5", "C")), (2, None, line("6", "C")), (2, 3, line(None, "C"))]
    rows = [(i, batch, "f", i, day(run), day(run), text) for i, (batch, run, text) in enumerate(sent)]
    spark.createDataFrame(rows, "line_id long, batch_id long, source_file string, line_no long, run_date date, window_to date, line string").write.parquet(f"{folder}/vehicle_lines.parquet")
    spark.createDataFrame([(1, "done"), (2, "failed")], "batch_id long, status string").write.parquet(f"{folder}/ingest_log.parquet")
    # vehicle 1 is stored twice
    register = spark.createDataFrame([(x, "A") for x in "1123"], "id string, marka string")
    spark.createDataFrame([], register_schema()).unionByName(register, allowMissingColumns=True).write.parquet(f"{folder}/vehicle_register.parquet")
    got = fleet.pending_files_load(spark, folder)
    assert sorted((r.id, r.outcome, r.marka, r.wojewodztwo_kod) for r in got.collect()) == [
        ("1", "replaced", "C", None), ("1", "replaced", "C", None), ("2", "kept", "B", "02"), ("3", "replaced", None, "02"),
        ("4", "kept", "C", "02"), ("5", "inserted", "C", "02"), ("6", "kept", "C", "02"),
    ]
    assert not [path for path in got.inputFiles() if "/register/v000002/" in path]


def test_a_date_reads_only_the_history_that_can_hold_it(spark, tables):
    folder = str(tables / "sf0.001")
    path = f"{storage.new_job_dir(spark, 'test_as_of')}/history"
    fleet.write_version_history(read_table(spark, folder, "vehicle_register"), read_table(spark, folder, "vehicle_lines"), path)
    assert len(storage.list_dirs(spark, path)) > 2
    old, new = (fleet.as_of(spark.read.parquet(path), day) for day in (dt.date(1900, 1, 1), dt.date(2026, 11, 30)))
    files = [df._jdf.queryExecution().executedPlan().collectLeaves().head().selectedPartitions().totalNumberOfFiles() for df in (old, new)]
    assert files[1] < files[0]
    assert same(rows(old), rows(read_table(spark, folder, "vehicle_register")))
    assert same(rows(new), rows(loads.merged_register(spark, folder)))
