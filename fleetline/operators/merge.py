"""Type-1 upsert on a key, staged-batch acceptance and key-constraint checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """A batch holds null or repeated keys and must not be merged."""


#: Bits in the filter of ``likely``, at most 16 MB. With 5 million keys 4 % of all other rows pass it, with 50 million 31 %.
FILTER_BITS = 2**27
_BLOCK = 2**15


def likely(df: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Add ``_likely`` to a stored table: false only where a row's key is surely none of ``keys``.

    Each key sets one bit of a map that is small enough to broadcast, so wide rows that a join with few
    keys would not match need no shuffle. ``df`` and ``keys`` are read once more, so both should be stored.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    block, place = F.floor(slot / _BLOCK).alias("_block"), slot % _BLOCK
    bits = keys.select(block, place.alias("_place")).groupBy("_block").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return df.withColumn("_block", block).join(F.broadcast(bits), "_block", "left").select(*df.columns, found.alias("_likely"))


def without_keys(stored: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """The rows of a stored table whose key is none of ``keys``; only likely matches are shuffled to find out."""
    marked = likely(stored, keys, key)
    unsure = marked.where("_likely").drop("_likely")
    return marked.where("not _likely").drop("_likely").unionByName(unsure.join(keys.select(key), key, "left_anti"))


def upsert(target: DataFrame, batch: DataFrame, key: str = "id", stored: bool = False) -> DataFrame:
    """Replace matched target rows whole (nulls included), insert new keys, keep the rest.

    Equal to ``MERGE ... WHEN MATCHED UPDATE * WHEN NOT MATCHED INSERT *`` for a batch
    with unique non-null keys. The anti-join shuffles the target once on the key (or,
    when adaptive execution measures the batch keys as small, broadcasts them).
    A matched row may change any column, its region included: the merge tests only
    the key, never a partition column. Where both are ``stored`` tables, reading them twice
    costs less than that shuffle, and nearly all rows that stay are spared it.
    """
    columns = target.columns
    kept = without_keys(target, batch, key) if stored else target.join(batch.select(key), on=key, how="left_anti")
    return kept.unionByName(batch.select(*columns))


def key_violations(df: DataFrame, keys: Sequence[str], key: str = "id", count_name: str = "lines") -> DataFrame:
    """Rows per (``keys``, key) where the key is null or repeated; null keys group together."""
    grouped = df.groupBy(*keys, key).agg(F.count(F.lit(1)).alias(count_name))
    return grouped.where(F.col(key).isNull() | (F.col(count_name) > 1))


def assert_unique_keys(df: DataFrame, key: str = "id") -> None:
    """Fail before any write when a key is null or repeated (a primary-key check)."""
    bad = key_violations(df, [], key).limit(1).collect()
    if bad:
        raise KeyViolation(f"{key} must be unique and non-null; offending value: {bad[0][key]!r}")


def accepted_batches(staging: DataFrame, batch_col: str, key: str = "id") -> DataFrame:
    """Per staging batch: ``accepted`` when no key is null or repeated, and its row count.

    Two aggregations, both map-side combined: per (batch, key) counts, then per batch.
    """
    per_key = staging.groupBy(batch_col, key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(batch_col).agg(
        (F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), 1).otherwise(0)) == 0).alias("accepted"),
        F.sum("_n").alias("rows"),
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where null keys match each other (null groups are real groups in reports)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
