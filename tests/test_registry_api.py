"""The distributed API source over made-up recorded responses served by an injected fetch."""

from __future__ import annotations

import json
import sys

import pytest
from pyspark import cloudpickle

from fleetline.sources.registry_api import register_sources, windows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE = "https://registry.example.invalid/pojazdy"

# made-up responses: region 02 has three pages with an empty middle one, region 04 has an
# envelope without a data key on its second page
PAGES = {
    ("02", 1): {"data": [{"id": "A1", "attributes": {"marka": "ŻUK"}}, {"id": 7}], "links": {"next": f"{BASE}?page=2&r=02"}},
    ("02", 2): {"data": [], "links": {"next": f"{BASE}?page=3&r=02"}},
    ("02", 3): {"data": [{"id": "A3"}], "links": {"next": ""}},
    ("04", 1): {"data": None, "links": {"next": f"{BASE}?page=2&r=04"}},
    ("04", 2): {"links": {}},
}


def fake_fetch(url, params):
    if params is not None:
        if set(params) != {"wojewodztwo", "data-od", "data-do", "pokaz-wszystkie-pola", "tylko-zarejestrowane", "limit"}:
            return 400, "{}"
        key = (params["wojewodztwo"], 1)
    else:
        query = dict(p.split("=") for p in url.split("?", 1)[1].split("&"))
        key = (query["r"], int(query["page"]))
    if key not in PAGES:
        return 404, "{}"
    return 200, json.dumps(PAGES[key], ensure_ascii=False)


def test_windows_split_and_guard():
    import datetime as dt

    assert windows(dt.date(2026, 1, 1), dt.date(2026, 1, 9), 4) == [
        (dt.date(2026, 1, 1), dt.date(2026, 1, 4)),
        (dt.date(2026, 1, 5), dt.date(2026, 1, 8)),
        (dt.date(2026, 1, 9), dt.date(2026, 1, 9)),
    ]
    assert windows(dt.date(2026, 1, 1), dt.date(2026, 1, 1), 4) == [(dt.date(2026, 1, 1), dt.date(2026, 1, 1))]
    with pytest.raises(ValueError):
        windows(dt.date(2026, 1, 2), dt.date(2026, 1, 1), 4)


def test_scan_follows_links_past_empty_pages(spark):
    register_sources(spark, fake_fetch)
    df = (
        spark.read.format("registry_vehicles")
        .option("base_url", BASE)
        .option("regions", "02")
        .option("date_from", "2026-12-01")
        .option("date_to", "2026-12-04")
        .load()
    )
    rows = [(r.page_no, r.record_no, r.id, json.loads(r.line)) for r in df.orderBy("page_no", "record_no").collect()]
    assert rows == [(1, 0, "A1", {"id": "A1", "attributes": {"marka": "ŻUK"}}), (1, 1, "7", {"id": 7}), (3, 0, "A3", {"id": "A3"})]
    assert "ŻUK" in df.where("id = 'A1'").first().line


def test_scan_fails_on_missing_data_key(spark):
    register_sources(spark, fake_fetch)
    df = (
        spark.read.format("registry_vehicles")
        .option("base_url", BASE)
        .option("regions", "04")
        .option("date_from", "2026-12-01")
        .option("date_to", "2026-12-01")
        .load()
    )
    with pytest.raises(Exception, match="data key"):
        df.collect()


DICTS = {
    "https://registry.example.invalid/slowniki/wojewodztwa": {"data": {"id": "wojewodztwa", "attributes": {"dostepne-rekordy-slownika": [
        {"klucz-slownika": "02", "wartosc-slownika": "NADODRZAŃSKIE", "liczba-wystapien": 7}]}}},
    "https://registry.example.invalid/slowniki/marka": {"errors": []},
}


def fake_dictionary_fetch(url, params):
    # made-up dictionary responses
    if url not in DICTS:
        return 404, "{}"
    return 200, json.dumps(DICTS[url], ensure_ascii=False)


def test_dictionary_source_reads_one_document_per_dictionary(spark):
    from fleetline.operators.flatten import flatten_dictionary

    register_sources(spark, fake_dictionary_fetch)
    reader = spark.read.format("registry_dictionaries").option("base_url", "https://registry.example.invalid/slowniki")
    docs = reader.option("dictionaries", "wojewodztwa").load()
    rows = docs.collect()
    assert [r.dictionary for r in rows] == ["wojewodztwa"] and rows[0].fetched_at is not None
    flat = flatten_dictionary(docs, keep=["dictionary"]).collect()
    assert [(r.klucz_slownika, r.wartosc_slownika, r.liczba_wystapien) for r in flat] == [("02", "NADODRZAŃSKIE", 7)]
    with pytest.raises(Exception, match="data key"):
        reader.option("dictionaries", "marka").load().collect()


def test_restarted_stream_fetches_only_new_dates(spark, tmp_path):
    log = str(tmp_path / "requests")

    def logged(url, params):
        with open(log, "a") as f:
            f.write(f"{params['data-od']}-{params['data-do']}\n")
        return 200, json.dumps({"data": [{"id": params["data-od"]}], "links": {}})

    register_sources(spark, logged)
    seen = []
    for end in ("2026-12-04", "2026-12-04", "2026-12-07"):
        stream = spark.readStream.format("registry_vehicles").options(base_url=BASE, regions="02", date_from="2026-12-01", date_to=end, window_days="2").load()
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start(f"{tmp_path}/lines")
        query.awaitTermination()
        with open(log) as f:
            seen.append(sorted(set(f.read().split())))
    assert seen == [["20261201-20261202", "20261203-20261204"]] * 2 + [["20261201-20261202", "20261203-20261204", "20261205-20261206", "20261207-20261207"]]
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/lines").collect()) == ["20261201", "20261203", "20261205", "20261207"]
    with open(log) as f:
        assert len(f.readlines()) == 4
