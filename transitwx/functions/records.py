"""Record encodings: status messages as JSON bytes, and rows as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitwx.functions.util import as_col
from transitwx.schemas import SNAPSHOT_MESSAGE

#: ``from_json`` options: null for bad input, and only what the JSON standard allows.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _json_text(value: Column) -> Column:
    """A parsed JSON value if it is a string, else null: numbers and objects are not turned into text."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def snapshot_from_json(value) -> Column:
    """Message bytes to a typed snapshot struct (timestamp, timestamp_unix, oid, lines).

    Unknown fields are ignored, a field of the wrong JSON type is null, and a
    value that is not a JSON object gives null in every field.
    """
    text = as_col(value).cast("string")
    parsed = F.from_json(
        F.when(is_json_object(text), text),
        "timestamp variant, timestamp_unix bigint, oid variant, lines array<struct<line: variant, status: variant, raw_text: variant>>",
        JSON_OPTIONS,
    )
    entry_fields = ["line", "status", "raw_text"]
    lines = F.transform(
        parsed["lines"], lambda e: F.when(e.isNotNull(), F.struct(*[_json_text(e[c]).alias(c) for c in entry_fields]))
    )
    fields = {"timestamp": _json_text(parsed["timestamp"]), "timestamp_unix": parsed["timestamp_unix"], "oid": _json_text(parsed["oid"]), "lines": lines}
    return F.struct(*[fields[f.name].alias(f.name) for f in SNAPSHOT_MESSAGE])


def object_id(value) -> Column:
    """The record id of a message: ``_id.$oid`` when it is a string, else ``oid`` when that is one."""
    text = as_col(value).cast("string")
    parsed = F.from_json(F.when(is_json_object(text), text), "oid variant, _id struct<`$oid`: variant>", JSON_OPTIONS)
    return F.coalesce(_json_text(parsed["_id"]["$oid"]), _json_text(parsed["oid"]))


def is_json_object(text) -> Column:
    """True when the text is one well-formed JSON object and nothing else.

    The parser stops after the first value of a text, so the text is put into
    an array before a last element: that must then be the second one.
    """
    t = as_col(text)
    parts = F.from_json(F.concat(F.lit("["), t, F.lit(",0]")), "array<string>", JSON_OPTIONS)
    return F.coalesce(t.rlike(r"^\s*\{") & (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == "0"), F.lit(False))


def row_to_json(*cols) -> Column:
    """The given columns (all when none) as one JSON object; null fields left out."""
    fields = [as_col(c) for c in cols] if cols else [F.col("*")]
    return F.to_json(F.struct(*fields))


def snapshot_message_value(timestamp="timestamp", timestamp_unix="timestamp_unix", lines="lines", oid="oid") -> Column:
    """UTF-8 JSON bytes of a snapshot as the raw status topic carries it."""
    body = F.struct(
        as_col(timestamp).alias("timestamp"),
        as_col(timestamp_unix).alias("timestamp_unix"),
        as_col(lines).alias("lines"),
        as_col(oid).alias("oid"),
    )
    return F.to_json(body).cast("binary")


def utf8_bytes(text) -> Column:
    """A string as its UTF-8 bytes; null stays null."""
    return as_col(text).cast("binary")
