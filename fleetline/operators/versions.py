"""From landed lines to one current version per vehicle, plus the quarantine of bad lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.functions.records import JSON_OPTIONS, is_json_object, text_sql, written_text
from fleetline.operators.dedup import latest_per_key
from fleetline.operators.flatten import flatten_lines
from fleetline.schemas import KEY, REGISTER_COLUMNS

# A later load wins: latest run, then latest window end, then the greatest raw line
# in binary UTF-8 order (identical lines give identical rows, so ties are harmless).
LOAD_ORDER = ("run_date", "window_to", "line")


def with_id(lines: DataFrame) -> DataFrame:
    """Add the vehicle id of each raw ``line``: null if the line is no JSON object or has none."""
    read = F.when(is_json_object(F.col("line")), F.from_json("line", "id string", JSON_OPTIONS))
    parsed = lines.withColumns({"_r": read, "_w": written_text(F.col("line"), [KEY])})
    return parsed.withColumn(KEY, F.when(F.col("_r").isNotNull(), F.expr(text_sql("_r", "_w", KEY)))).drop("_r", "_w")


def keyed_lines(lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Landed lines with their vehicle id and file metadata."""
    keep = list(dict.fromkeys(["line_id", "batch_id", *LOAD_ORDER, *extra]))
    return with_id(lines.select(*keep)).select(KEY, *keep)


def quarantined(keyed: DataFrame) -> DataFrame:
    """Lines never merged: not a JSON object, or no id. Kept with their file and line number."""
    return keyed.where(F.col(KEY).isNull())


def latest_versions(keyed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per id: the 71 register columns of its winning line, plus ``carry`` columns.

    Winners are picked by id and load order alone; only they are parsed in full.
    """
    narrow = keyed.where(F.col(KEY).isNotNull()).select(KEY, *dict.fromkeys([*LOAD_ORDER, *carry]))
    return flatten_lines(latest_per_key(narrow, [KEY], list(LOAD_ORDER)).drop(KEY), keep=list(carry), checked=True).select(*REGISTER_COLUMNS, *carry)
