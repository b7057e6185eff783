"""Property checks of the core operators against small Python models."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetline.operators.flatten import flatten_lines
from fleetline.operators.merge import upsert

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.sampled_from([f"{i:02d}" for i in range(12)])
rows = st.lists(st.tuples(ids, st.sampled_from(["A", "B", None]), st.sampled_from(["02", "14", None])), max_size=10)


def unique(batch):
    seen, out = set(), []
    for r in batch:
        if r[0] not in seen:
            seen.add(r[0])
            out.append(r)
    return out


def model(target, batch):
    state = {r[0]: r for r in target}
    state.update({r[0]: r for r in batch})
    return sorted(state.values(), key=str)


@SETTINGS
@given(target=rows, batch=rows)
def test_upsert_matches_model_and_is_idempotent(spark, target, batch):
    schema = "id string, marka string, wojewodztwo_kod string"
    target, batch = unique(target), unique(batch)
    t, b = spark.createDataFrame(target, schema), spark.createDataFrame(batch, schema)
    once = sorted((tuple(r) for r in upsert(t, b).collect()), key=str)
    assert once == model(target, batch)
    assert sorted((tuple(r) for r in upsert(upsert(t, b), b).collect()), key=str) == once


# made-up attribute values of every JSON kind, including ones the typing rules reject
values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["2020-01-02", "2021-02-30", "20200102", "2020-01-02T10:00:00", "1850", "true", "ŁÓDŹ", " 02 ", ""]),
)


def expect(kind, v, present):
    if not present or v is None:
        return None
    if kind == "int":
        return v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if kind == "boolean":
        return v if isinstance(v, bool) else None
    if kind == "date":
        if isinstance(v, str) and len(v) == 10 and v[4] == "-" and v[7] == "-":
            try:
                return dt.date.fromisoformat(v)
            except ValueError:
                return None
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return json.dumps(v)
    return v


FIELDS = [("masa-wlasna", "masa_wlasna", "int"), ("pojemnosc-skokowa-silnika", "pojemnosc_skokowa_silnika", "double"),
          ("hak", "hak", "boolean"), ("data-pierwszej-rejestracji-w-kraju", "data_pierwszej_rejestracji_w_kraju", "date"),
          ("marka", "marka", "string")]


@SETTINGS
@given(records=st.lists(st.tuples(*[st.tuples(st.booleans(), values) for _ in FIELDS], st.booleans()), min_size=1, max_size=40))
def test_flatten_follows_typing_rules(spark, records):
    lines, expected = [], []
    for i, (*fields, truncate) in enumerate(records):
        attrs = {key: v for (key, _, _), (present, v) in zip(FIELDS, fields) if present}
        text = json.dumps({"id": str(i), "attributes": attrs}, ensure_ascii=False)
        if truncate:
            text = text[: len(text) // 2]
            expected.append((i, None, *[None] * len(FIELDS)))
        else:
            expected.append((i, str(i), *[expect(kind, v, present) for (_, _, kind), (present, v) in zip(FIELDS, fields)]))
        lines.append((i, text))
    df = spark.createDataFrame(lines, "line_id long, line string")
    got = [tuple(r) for r in flatten_lines(df).select("line_id", "id", *[n for _, n, _ in FIELDS]).orderBy("line_id").collect()]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(b, float) and not isinstance(b, bool):
                assert a is not None and abs(a - b) <= 1e-6 * max(1.0, abs(b)), (g, e, lines[g[0]][1])
            else:
                assert a == b, (g, e, lines[g[0]][1])
