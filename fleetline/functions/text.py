"""Text normalisation helpers for register values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_name(marka: Column) -> Column:
    """A make compared loosely: surrounding Unicode white space removed, upper-cased."""
    return F.upper(F.regexp_replace(marka, r"(?U)^\s+|\s+$", ""))


def valid_production_year(rok: Column, lowest: int, highest: int) -> Column:
    """The production year as an int when it is exactly four ASCII digits in range, else null."""
    year = F.when(rok.rlike(r"\A[0-9]{4}\z"), rok.cast("int"))
    return F.when((year >= lowest) & (year <= highest), year)
