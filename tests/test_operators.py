"""Edge cases of the core operators on small frames built here (odd values included)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from fleetline.operators.dedup import first_per_key, latest_per_key
from fleetline.operators.flatten import flatten_dictionary, flatten_lines, to_raw_records
from fleetline.operators.merge import KeyViolation, assert_unique_keys, upsert
from fleetline.schemas import REGISTER_COLUMNS, register_schema


def lines_frame(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")


def test_flatten_typing_rules(spark):
    # made-up records exercising each typing rule
    lines = [
        '{"id":"1","type":"pojazd","attributes":{"marka":"ŠKODA","dopuszczalna-masa-calkowita":1850,'
        '"pojemnosc-skokowa-silnika":1598.0,"hak":true,"data-pierwszej-rejestracji-w-kraju":"2020-01-02","wojewodztwo-kod":"02"},'
        '"links":{"self":"https://example.invalid/1"}}',
        '{"id":2,"attributes":{"dopuszczalna-masa-calkowita":"1850","pojemnosc-skokowa-silnika":"1.5","hak":"true",'
        '"data-pierwszej-rejestracji-w-kraju":"20200102","wojewodztwo-kod":14}}',
        '{"id":"3","attributes":{"dopuszczalna-masa-calkowita":1850.0,"masa-wlasna":3000000000,'
        '"data-pierwszej-rejestracji-w-kraju":"2021-02-30","nieznane-pole":"x"}}',
        '{"id":"4","attributes":{"marka":"AB", "model":"truncated',
        '[1,2]',
        '{"id":null,"attributes":null}',
    ]
    rows = {r.line_id: r for r in flatten_lines(lines_frame(spark, lines)).collect()}
    a = rows[0]
    assert (a.id, a.marka, a.dmc, a.pojemnosc_skokowa_silnika, a.hak) == ("1", "ŠKODA", 1850, 1598.0, True)
    assert a.data_pierwszej_rejestracji_w_kraju == dt.date(2020, 1, 2) and a.link_self == "https://example.invalid/1"
    b = rows[1]
    assert (b.id, b.dmc, b.pojemnosc_skokowa_silnika, b.hak, b.data_pierwszej_rejestracji_w_kraju, b.wojewodztwo_kod) == (
        "2", None, None, None, None, "14")
    c = rows[2]
    assert (c.dmc, c.masa_wlasna, c.data_pierwszej_rejestracji_w_kraju) == (None, None, None)
    for i in (3, 4, 5):
        assert all(v is None for k, v in rows[i].asDict().items() if k != "line_id")
    assert len(rows[0]) == 72


def test_flatten_round_trip_keeps_every_column(spark):
    # every column gets a distinguishable value so a swapped mapping shows
    values = []
    for f in register_schema().fields:
        kind = f.dataType.simpleString()
        i = REGISTER_COLUMNS.index(f.name)
        values.append({"string": f"v{i}", "int": 1000 + i, "double": i + 0.5, "date": dt.date(2000, 1, 1) + dt.timedelta(days=i),
                       "boolean": i % 2 == 0}[kind])
    flat = spark.createDataFrame([tuple(values)], register_schema())
    back = flatten_lines(to_raw_records(flat).withColumn("line_id", F.lit(0)), keep=["line_id"]).drop("line_id")
    assert back.collect()[0] == flat.collect()[0]


def test_upsert_semantics(spark):
    schema = "id string, marka string, wojewodztwo_kod string"
    target = spark.createDataFrame([("1", "A", "02"), ("2", "B", "02"), ("3", "C", "04")], schema)
    batch = spark.createDataFrame([("2", None, "14"), ("9", "N", "06")], schema)
    out = sorted(tuple(r) for r in upsert(target, batch).collect())
    assert out == [("1", "A", "02"), ("2", None, "14"), ("3", "C", "04"), ("9", "N", "06")]
    twice = sorted(tuple(r) for r in upsert(upsert(target, batch), batch).collect())
    assert twice == out
    empty = spark.createDataFrame([], schema)
    assert sorted(tuple(r) for r in upsert(target, empty).collect()) == sorted(tuple(r) for r in target.collect())
    assert sorted(tuple(r) for r in upsert(empty, batch).collect()) == sorted(tuple(r) for r in batch.collect())
    other = spark.createDataFrame([("3", "Z", "02")], schema)
    ab = sorted(tuple(r) for r in upsert(upsert(target, batch), other).collect())
    ba = sorted(tuple(r) for r in upsert(upsert(target, other), batch).collect())
    assert ab == ba


def test_key_check_rejects_null_and_repeats(spark):
    with pytest.raises(KeyViolation):
        assert_unique_keys(spark.createDataFrame([("1",), ("1",)], "id string"))
    with pytest.raises(KeyViolation):
        assert_unique_keys(spark.createDataFrame([(None,), ("2",)], "id string"))
    assert_unique_keys(spark.createDataFrame([("1",), ("2",)], "id string"))


def test_dedup_orders(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 5, "z"), (None, 1, "n"), (None, 3, "m")], "k string, o int, v string")
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], ["o"]).collect()}
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["o"]).collect()}
    assert latest == {"a": "y", "b": "z", None: "m"} and first == {"a": "x", "b": "z", None: "n"}


def test_dictionary_flatten_outer_and_repeats(spark):
    doc = ('{"data":{"id":"wojewodztwa","links":{"self":"s"},"attributes":{"dostepne-rekordy-slownika":['
           '{"klucz-slownika":"02","wartosc-slownika":"A","liczba-wystapien":7},'
           '{"klucz-slownika":"10","wartosc-slownika":"B","liczba-wystapien":3000000000},'
           '{"klucz-slownika":"02","wartosc-slownika":"A","liczba-wystapien":9}]}}}')
    empty = '{"data":{"id":"marka","attributes":{"dostepne-rekordy-slownika":[]}}}'
    docs = spark.createDataFrame([(1, doc), (2, empty)], "doc_id long, doc string")
    rows = flatten_dictionary(docs, keep=["doc_id"]).collect()
    assert len(rows) == 4
    assert [r.liczba_wystapien for r in rows if r.doc_id == 1] == [7, 3000000000, 9]
    assert [(r.pos, r.klucz_slownika) for r in rows if r.doc_id == 2] == [(None, None)]


def test_jobs_need_a_shared_folder():
    from types import SimpleNamespace

    from fleetline import storage

    session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: default),
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_root(session)
    session.conf = SimpleNamespace(get=lambda key, default=None: "hdfs:///shared/x/")
    assert storage.shared_root(session) == "hdfs:///shared/x"
