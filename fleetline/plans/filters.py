"""Landed-data forms of the registry API's request arguments.

Each is a predicate or projection on the register that Catalyst pushes into the
Parquet scan (``PushedFilters``, pruned ``ReadSchema``); on a register partitioned by
region, the region filter also prunes whole partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.functions.dates import validate_range
from fleetline.sources.tables import read_table


def by_region(register: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Rows whose region code equals one of ``codes`` exactly (null never matches)."""
    return register.where(F.col("wojewodztwo_kod").isin(list(codes)))


def by_first_registration(register: DataFrame, lo: str, hi: str, column: str = "data_pierwszej_rejestracji_w_kraju") -> DataFrame:
    """Rows with ``column`` in [lo, hi], both inclusive; lo after hi is an error."""
    validate_range(lo, hi)
    return register.where(F.col(column).between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def registered(register: DataFrame) -> DataFrame:
    """Vehicles still registered: no deregistration date (a reason alone does not exclude)."""
    return register.where(F.col("data_wyrejestrowania_pojazdu").isNull())


def region_filter(spark: SparkSession, folder: str, codes: Sequence[str] = ("02", "14")) -> DataFrame:
    reg = read_table(spark, folder, "vehicle_register")
    return by_region(reg, codes).select("id", "wojewodztwo_kod", "marka", "model", "data_pierwszej_rejestracji_w_kraju")


def registration_date_range(spark: SparkSession, folder: str, lo: str = "2020-01-01", hi: str = "2020-12-31") -> DataFrame:
    reg = read_table(spark, folder, "vehicle_register")
    return by_first_registration(reg, lo, hi).select("id", "data_pierwszej_rejestracji_w_kraju", "wojewodztwo_kod", "marka", "model")


def registered_only(spark: SparkSession, folder: str) -> DataFrame:
    reg = read_table(spark, folder, "vehicle_register")
    return registered(reg).select(
        "id", "data_wyrejestrowania_pojazdu", "przyczyna_wyrejestrowania_pojazdu", "wojewodztwo_kod", "marka", "model"
    )


def field_subset(spark: SparkSession, folder: str, columns: Sequence[str] = ("id", "marka", "model", "rodzaj_paliwa", "wojewodztwo_kod")) -> DataFrame:
    """The register projected to caller-named columns, all rows kept."""
    return read_table(spark, folder, "vehicle_register").select(*columns)
