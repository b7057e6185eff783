"""Finding pattern matches and their places with built-in SQL functions only.

Places count code points. Matches are leftmost, greedy and non-overlapping, as a regular
expression engine finds them in one pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_total(values: Column) -> Column:
    """The sum of all elements before each one. Two levels of chunks keep long arrays from costing their square."""

    def before(part: Column, first: Column) -> Column:
        start = F.struct(first.cast("long").alias("sum"), F.array().cast("array<bigint>").alias("out"))
        step = lambda s, x: F.struct((s["sum"] + x).alias("sum"), F.concat(s["out"], F.array(s["sum"])).alias("out"))
        return F.aggregate(part, start, step, lambda s: s["out"])

    def chunked(v: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / CHUNK).cast("int")), lambda i: F.slice(v, i * CHUNK + 1, CHUNK))
        sums = lambda p: F.transform(p, lambda x: F.aggregate(x, F.lit(0).cast("long"), lambda a, b: a + b))
        return let(parts, lambda p: F.flatten(F.zip_with(p, before(sums(p), F.lit(0)), before)))

    return let(values, lambda v: F.when(F.size(v) == 0, F.array().cast("array<bigint>")).otherwise(chunked(v)))


def matches(text: Column, pattern: str, kind: int, gate: Column, context: int = 0) -> Column:
    """All matches as an array of structs: ``start``, ``end`` (exclusive), ``kind``, ``match``, and the text just ``before``.

    ``gate`` is a cheap condition that holds for every text with a match; other texts are not searched further.
    """

    def placed(found: Column, gaps: Column) -> Column:
        lengths = F.zip_with(gaps, found, lambda g, m: F.length(g) + F.coalesce(F.length(m), F.lit(0)))
        starts = F.zip_with(running_total(lengths), gaps, lambda at, g: at + F.length(g))

        def one(at: Column, m: Column) -> Column:
            start = at.cast("int")
            return F.struct(start.alias("start"), (start + F.length(m)).alias("end"), F.lit(kind).alias("kind"), m.alias("match"))

        spans = F.zip_with(F.slice(starts, F.lit(1), F.size(found)), found, one)
        if not context:
            return F.transform(spans, lambda s: s.withField("before", F.lit("")))
        return F.zip_with(spans, F.slice(gaps, F.lit(1), F.size(found)), lambda s, g: s.withField("before", F.right(g, F.lit(context))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    all_of = let(found, lambda m: F.when(F.size(m) > 0, let(F.split(text, pattern, -1), lambda gaps: placed(m, gaps))))
    return F.coalesce(F.when(gate, all_of), NO_SPANS())


def NO_SPANS() -> Column:
    return F.array().cast("array<struct<start:int,end:int,kind:int,match:string,before:string>>")


def listed(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    keys = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(keys, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))
