"""Flatten raw records: landed vehicle lines and code dictionary documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.functions.records import flat_columns_sql, parse_record, quote, written_text
from fleetline.schemas import DICTIONARY_DOC, TEXT_PATHS


def flatten_lines(lines: DataFrame, keep: list[str] | tuple[str, ...] = ("line_id",), line_col: str = "line", checked: bool = False) -> DataFrame:
    """One flat 71-column row per raw line, no cleaning; ``keep`` columns ride along.

    A line that is not a JSON object gives all nulls; a rejected value gives a null in
    its own column only. One ``from_json`` per line, then plain field extraction. With
    ``checked`` the caller has made sure that every line is a JSON object.
    """
    parsed = lines.select(*keep, parse_record(F.col(line_col), checked=checked).alias("_r"), written_text(F.col(line_col), TEXT_PATHS).alias("_w"))
    return parsed.selectExpr(*[quote(k) for k in keep], *flat_columns_sql("_r", "_w"))


def parse_dictionary(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add the typed dictionary struct ``_d`` (the ``data`` object) to each document row."""
    return docs.withColumn("_d", F.from_json(F.col(doc_col), DICTIONARY_DOC, {"mode": "PERMISSIVE"}).getField("data"))


def flatten_dictionary(docs: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per dictionary entry with its 0-based position.

    A null, empty or missing entry array gives one row with null position, key, value
    and count (an outer unnest); repeated keys and repeated documents are kept.
    """
    parsed = parse_dictionary(docs)
    exploded = parsed.select(
        *keep,
        F.col("_d.id").alias("id_slownika"),
        F.col("_d.links.self").alias("link_do_slownika"),
        F.posexplode_outer(F.col("_d.attributes").getField("dostepne-rekordy-slownika")).alias("pos", "_e"),
    )
    return exploded.select(
        *keep,
        "id_slownika",
        "link_do_slownika",
        F.col("pos").cast("int").alias("pos"),
        F.col("_e").getField("klucz-slownika").alias("klucz_slownika"),
        F.col("_e").getField("wartosc-slownika").alias("wartosc_slownika"),
        F.col("_e").getField("liczba-wystapien").alias("liczba_wystapien"),
    )


def to_raw_records(flat: DataFrame) -> DataFrame:
    """The inverse of the flatten: one raw JSON record per flat row (``line`` column).

    Attribute names are the registry's hyphenated ones; null fields are omitted, as the
    registry does, and non-ASCII letters stay unescaped.
    """
    from fleetline.schemas import VEHICLE_FIELDS

    top = [F.col(name).alias(path) for path, name, _ in VEHICLE_FIELDS if "." not in path and name in flat.columns]
    attrs = [F.col(name).alias(path.split(".", 1)[1]) for path, name, _ in VEHICLE_FIELDS if path.startswith("attributes.") and name in flat.columns]
    links = [F.col(name).alias(path.split(".", 1)[1]) for path, name, _ in VEHICLE_FIELDS if path.startswith("links.") and name in flat.columns]
    parts = [*top, F.struct(*attrs).alias("attributes")]
    if links:
        parts.append(F.struct(*links).alias("links"))
    return flat.select(F.to_json(F.struct(*parts), {"dateFormat": "yyyy-MM-dd"}).alias("line"))
