"""De-duplication by key: latest version wins, or first array position wins.

Both are aggregations over ``max``/``min`` of a struct, so Spark combines map-side before the
shuffle; a hot key costs one aggregation buffer, not one task holding all of its rows. Text in
the struct makes Spark sort rows by key, so pass no more columns than the choice needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.functions.records import quote


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool) -> DataFrame:
    payload = [c for c in df.columns if c not in keys and c not in order]
    fn = "max" if largest else "min"
    ordered = ", ".join(f"{quote(c)} AS _o{i}" for i, c in enumerate(order))
    packed = f"struct({ordered}{', ' if order else ''}struct({', '.join(quote(c) for c in payload)}) AS _p)"
    picked = df.groupBy(*keys).agg(F.expr(f"{fn}({packed})").alias("_w"))
    return picked.selectExpr(
        *[quote(k) for k in keys],
        *[f"_w._o{i} AS {quote(c)}" for i, c in enumerate(order)],
        *[f"_w._p.{quote(c)} AS {quote(c)}" for c in payload],
    ).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (lexicographic).

    Ties on the whole tuple must carry identical rows (the tuple ends with the raw line).
    """
    return _pick(df, keys, order, largest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (e.g. array position)."""
    return _pick(df, keys, order, largest=False)
