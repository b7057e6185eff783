"""Column expressions that type raw registry records.

All of them are JVM-side expressions (``from_json``, ``json_object_keys``), so a
flatten stays inside whole-stage code generation and never leaves the executor JVM.

Typing rules of a raw record, as the permissive JSON reader with a strict date format
applies them field by field (a rejected value becomes null, its siblings survive):

* string: a JSON string unchanged; a number or boolean becomes its JSON text as written;
  an object or array is rejected;
* int: an integer literal within 32 bits;
* double: any JSON number (NaN and infinities, which only come from text, are nulled);
* boolean: ``true`` or ``false``;
* date: a string ``yyyy-MM-dd`` naming a real date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetline.schemas import VEHICLE_FIELDS, raw_vehicle_schema

# Options of the permissive reader; the explicit date format rejects compact dates
# ("20200102") and dates with a time part instead of misreading them.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "dateFormat": "yyyy-MM-dd",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
}


def is_json_object(line: Column) -> Column:
    """True when the text is one JSON object and nothing else, false otherwise (never null).

    The JSON functions stop at the end of the first value, so the text is read as a value
    inside an object of our own: anything after it then breaks that object or adds keys. The
    last key is a hash of the text, so no text can close the object itself.
    """
    end = F.xxhash64(line).cast("string")
    around = F.json_object_keys(F.concat(F.lit('{"line":'), line, F.lit(',"'), end, F.lit('":0}')))
    return F.coalesce(line.rlike(r"\A\s*\{") & (around == F.array(F.lit("line"), end)), F.lit(False))


def parse_record(line: Column, all_text: bool = False, checked: bool = False) -> Column:
    """Parse one raw record into its nested struct; a line that is not a complete JSON
    object (truncated, an array, a scalar) gives a null struct.

    The reader alone is not enough: on a truncated line it keeps the fields it read
    before the break, so completeness is checked separately, unless the caller has (``checked``).
    """
    record = F.from_json(line, raw_vehicle_schema(all_text), JSON_OPTIONS)
    return record if checked else F.when(is_json_object(line), record)


def _leaf(record: Column, path: str) -> Column:
    out = record
    for part in path.split("."):
        out = out.getField(part)
    return out


def flat_column(record: Column, path: str, name: str, kind: str) -> Column:
    value = _leaf(record, path)
    if kind == "double":
        value = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return value.alias(name)


def quote(name: str) -> str:
    """A column or field name as a SQL identifier (names may contain hyphens)."""
    return "`" + name.replace("`", "``") + "`"


#: A field's value that isn't nested: all up to its colon (whole strings included), then a string's content or a bare value.
_VALUE = r'\G((?:[^":]|"(?:[^"\\]|\\.)*+"|:(?=\s*+[\[{n]))*+:\s*+)(?:"((?:[^"\\]|\\.)*+)"|([-+.\w]++))'


def written_text(line: Column, paths: Sequence[str]) -> Column:
    """The string fields ``paths`` of a raw line as written, each after a sign ``=``; a nested value has no sign.

    The reader turns nested values into text and respells fractions. Null where no such field holds a bare number
    or a nested value, as in nearly all lines: then what the reader gives is right.
    """
    names = "|".join(dict.fromkeys(p.rpartition(".")[2] for p in paths))
    odd = line.rlike(rf'"(?:{names})"\s*:\s*[-0-9\[{{]')
    schema = T.StructType([f for f in raw_vehicle_schema(all_text=True) if f.name in {p.partition(".")[0] for p in paths}])
    return F.when(odd, F.from_json(F.regexp_replace(line, _VALUE, '$1"=$2$3"'), schema, JSON_OPTIONS))


def _text_fields(text: Column) -> Column:
    return F.from_json(text, "map<string,string>", JSON_OPTIONS)


def marked_record(line: Column) -> Column:
    """The top-level fields of a raw record by name, for ``field_values``.

    A string's value stands between ``=`` and ``#``, a number or boolean as written after ``=#``; nested values are plain JSON text.
    """
    return _text_fields(F.regexp_replace(line, _VALUE, '$1"=$2#$3"'))


def field_values(record: Column) -> Column:
    """Every field of a raw record, of its attributes and of its links: an array of ``parent``, ``field`` and ``value``.

    ``record`` is a column selected with ``marked_record``. It is used once an object, so as an expression it would be parsed each time.
    """

    def entries(parent: str | None, of: Column) -> Column:
        named = F.transform(F.map_entries(of), lambda e: F.struct(F.lit(parent).cast("string").alias("parent"), e["key"].alias("field"), e["value"].alias("value")))
        return F.coalesce(named, F.array().cast("array<struct<parent:string,field:string,value:string>>"))

    return F.concat(entries(None, record), *[entries(parent, _text_fields(record[parent])) for parent in ("attributes", "links")])


def text_sql(record: str, written: str, path: str) -> str:
    """SQL text of a string field, from the parsed ``record`` or, if there, the result of ``written_text``."""
    field = ".".join(map(quote, path.split(".")))
    return f"CASE WHEN {written} IS NULL OR {record} IS NULL THEN {record}.{field} WHEN startswith({written}.{field}, '=') THEN substring({written}.{field}, 2) END"


def flat_column_sql(record: str, written: str, path: str, name: str, kind: str) -> str:
    """SQL text of one register column taken from the struct column ``record``, strings also from ``written``."""
    value = ".".join([quote(record), *[quote(p) for p in path.split(".")]])
    if kind == "string":
        value = text_sql(quote(record), quote(written), path)
    if kind == "double":
        value = f"CASE WHEN isnan({value}) OR abs({value}) = double('Infinity') THEN NULL ELSE {value} END"
    return f"{value} AS {quote(name)}"


def flat_columns_sql(record: str, written: str) -> list[str]:
    """The 71 register columns as SQL texts for one ``selectExpr`` (one call, not hundreds)."""
    return [flat_column_sql(record, written, path, name, kind) for path, name, kind in VEHICLE_FIELDS]
