"""The registry scan over a small request log; all answers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from fleetline import storage
from fleetline.operators.requests import ENDPOINT, scan_slices
from fleetline.plans.scans import load_runs
from fleetline.schemas import register_schema

LOG = "request_id long, url string, params array<struct<name:string,value:string>>, attempt int, http_status int, body string"
DAY = dt.date(2026, 12, 1)


def first(region, day=DAY):
    text = day.strftime("%Y%m%d")
    pairs = {"limit": "500", "data-do": text, "data-od": text, "wojewodztwo": region, "pokaz-wszystkie-pola": "true", "tylko-zarejestrowane": "false"}
    return ENDPOINT, list(pairs.items())


def page(ids, following=None):
    return json.dumps({"data": [{"id": i, "attributes": {"marka": f"M{i}"}} for i in ids], "links": {"next": following}})


def scan(spark, slices, answers):
    log = [(n, *request, attempt, status, body) for n, (request, attempt, status, body) in enumerate(answers)]
    asked = spark.createDataFrame(slices, "slice_id long, region_code string, date_from date, date_to date")
    return scan_slices(asked, spark.createDataFrame(log, LOG))


def statuses(status):
    return {r.slice_id: r.status for r in status.collect()}


def test_long_chains_are_followed_to_their_end_and_loops_fail(spark):
    links = [(f"page-{i}", None) for i in range(12)]
    answers = [(first("02"), 1, 200, page(["a"], "page-0"))]
    answers += [(link, 1, 200, page([f"b{i}"], f"page-{i + 1}" if i < 11 else "")) for i, link in enumerate(links)]
    answers += [(first("04"), 1, 200, page(["c"], "loop-0")), (("loop-0", None), 1, 200, page(["d"], "loop-1")), (("loop-1", []), 1, 200, page(["e"], "loop-0"))]
    records, status = scan(spark, [(1, "02", DAY, DAY), (2, "04", DAY, DAY), (3, "02", DAY, DAY)], answers)
    assert statuses(status) == {1: "ok", 2: "repeated_link", 3: "ok"}
    want = [(1, "a")] + [(i + 2, f"b{i}") for i in range(12)]
    assert sorted((r.slice_id, r.page_no, r.id) for r in records.collect()) == [(s, *w) for s in (1, 3) for w in want]


def test_failing_servers_are_tried_six_times_and_refusals_once(spark):
    slices = [(i, f"{i:02}", DAY, DAY) for i in range(1, 8)] + [(8, "01", DAY, DAY - dt.timedelta(1))]
    answers = [(first("01"), n, None if n % 2 else 503, None) for n in range(1, 6)] + [(first("01"), 6, 200, page(["a"]))]
    answers += [(first("02"), n, 429, None) for n in range(1, 7)] + [(first("02"), 7, 200, page(["b"]))]
    answers += [(first("03"), 1, 400, "no"), (first("03"), 2, 200, page(["c"]))]
    answers += [(first("04"), 1, 200, '{"data": ['), (first("05"), 1, 200, "{}"), (first("06"), 1, 200, '{"data": null}')]
    records, status = scan(spark, slices, answers)
    assert statuses(status) == {1: "ok", 2: "no_success", 3: "no_success", 4: "invalid_json", 5: "missing_data", 6: "ok", 7: "no_success", 8: "reversed_dates"}
    assert [(r.slice_id, r.id) for r in records.collect()] == [(1, "a")]


def test_nothing_asked_gives_nothing(spark):
    records, status = scan(spark, [], [(first("02"), 1, 200, page(["a"]))])
    assert records.count() == status.count() == 0


def test_runs_load_whole_or_not_at_all(spark):
    later = DAY + dt.timedelta(1)
    slices = [(1, "02", DAY, DAY), (2, "04", DAY, DAY), (3, "02", later, later), (4, "04", later, later)]
    answers = [(first("02"), 1, 200, page(["a", None])), (first("04"), 1, 200, page(["a", "b"])), (first("02", later), 1, 200, page(["b", "c"]))]
    records, status = scan(spark, slices, answers)
    folder = storage.new_job_dir(spark, "test_runs")
    got = load_runs(records, status, spark.createDataFrame([], register_schema()), folder)
    assert sorted((r.id, r.marka) for r in got.collect()) == [("a", "Ma"), ("b", "Mb")]
    runs = {r.date_from: (r.slices, r.failed, r.affected) for r in spark.read.parquet(f"{folder}/runs").collect()}
    assert runs == {DAY: (2, 0, 2), later: (2, 1, 0)}
    assert spark.read.parquet(f"{folder}/quarantine").count() == 1
    assert [r.slice_id for r in spark.read.parquet(f"{folder}/failed_slices").collect()] == [4]
    assert spark.read.text(f"{folder}/bronze").where("slice_id = 3").count() == 2
