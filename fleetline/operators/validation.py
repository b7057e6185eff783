"""Validation of landed lines against the declared record schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetline.functions.records import JSON_OPTIONS, flat_column, is_json_object, text_sql, written_text
from fleetline.schemas import ATTRIBUTE_KEYS, TEXT_PATHS, VEHICLE_FIELDS, raw_vehicle_schema

_ATTRIBUTES_AS_TEXT = T.StructType([T.StructField("attributes", T.StringType(), True)])


def validate_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Per line: valid_json, has_id, bad_fields, unknown_fields and region_mismatch.

    A field is bad when its value is present, not JSON null, and the typed parse
    rejects it: the all-text parse sees a value where the typed parse has null. String
    fields accept numbers and booleans, and reject objects and arrays.
    """
    line = F.col("line")
    # parse once per line into columns; every check below reads these columns, so no
    # parse is repeated per field
    parsed = lines.select(
        *dict.fromkeys([*keep, "region_arg"]),
        is_json_object(line).alias("_valid"),
        line.alias("_line"),
        F.from_json(line, raw_vehicle_schema(), JSON_OPTIONS).alias("_t"),
        F.from_json(line, raw_vehicle_schema(all_text=True), JSON_OPTIONS).alias("_x"),
        F.from_json(line, _ATTRIBUTES_AS_TEXT, JSON_OPTIONS).getField("attributes").alias("_a"),
        written_text(line, TEXT_PATHS).alias("_w"),
    )
    typed, text, written = F.col("_t"), F.col("_x"), F.col("_w")
    checks: list[Column] = []
    nested: list[Column] = []
    for path, name, kind in VEHICLE_FIELDS:
        if kind == "string":
            nested.append(F.when(~F.startswith(flat_column(written, path, name, kind), F.lit("=")), F.lit(name)))
            continue
        raw = flat_column(text, path, name, "string")
        value = flat_column(typed, path, name, kind)
        checks.append(F.when(raw.isNotNull() & value.isNull(), F.lit(name)))
    strings = F.when(written.isNotNull(), F.array(*nested)).otherwise(F.array().cast("array<string>"))
    bad = F.array_sort(F.array_distinct(F.array_compact(F.concat(F.array(*checks), strings))))
    known = F.array(*[F.lit(k) for k in ATTRIBUTE_KEYS])
    empty = F.array().cast("array<string>")
    unknown = F.array_sort(F.array_distinct(F.array_except(F.coalesce(F.json_object_keys("_a"), empty), known)))
    code = typed.getField("attributes").getField("wojewodztwo-kod")
    valid = F.col("_valid")
    # the text "true" may come from a string or a boolean, which is no id
    boolean_id = text.getField("id").isin("true", "false") & (F.expr("schema_of_variant(variant_get(try_parse_json(_line), '$.id', 'variant'))") == "BOOLEAN")
    return parsed.select(
        *keep,
        valid.alias("valid_json"),
        (valid & F.expr(text_sql("_x", "_w", "id")).isNotNull() & ~boolean_id).alias("has_id"),
        F.when(valid, bad).otherwise(empty).alias("bad_fields"),
        F.when(valid, unknown).otherwise(empty).alias("unknown_fields"),
        F.when(valid, F.coalesce(code != F.col("region_arg"), F.lit(False))).otherwise(F.lit(False)).alias("region_mismatch"),
    )
