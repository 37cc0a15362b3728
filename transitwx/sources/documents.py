"""Parsers for landed status XML and forecast JSON documents.

Both run inside the JVM (``from_xml`` and ``from_json`` with declared
schemas), so parsing is vectorised with the rest of the plan and no Python
worker is involved. Each returns one row per landed document with either
the parsed record or a reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitwx.functions.records import JSON_OPTIONS, is_json_object
from transitwx.functions.times import with_local_epoch

STATUS_XML_SCHEMA = (
    "timestamp string, "
    "subway struct<line: array<struct<name: string, status: string, text: string>>>, "
    "_corrupt_record string"
)

# Keys of the forecast's "currently" object that become columns.
CURRENT_FIELDS = ["time", "summary", "precipProbability", "precipIntensity", "humidity", "temperature", "ozone"]
# Top-level keys copied beside them; they win over same-named keys in "currently".
PLACE_FIELDS = ["minute_status", "latitude", "longitude", "timezone"]

FORECAST_SCHEMA = (
    "latitude double, longitude double, timezone string, "
    "currently struct<time: bigint, summary: string, precipProbability: double, precipIntensity: double, "
    "humidity: double, temperature: double, ozone: double>, "
    "minutely struct<summary: string>"
)


def document_digest(path, body) -> Column:
    """SHA-256 of (path, body): the identity of a landed document."""
    return F.sha2(F.concat_ws("\u0000", path, body), 256)


def document_id(digest, landed_at) -> Column:
    """A record id: landing second as 8 hex digits, then 32 hex digits of the document digest.

    Equal for equal (path, body); the landing prefix keeps ids sortable by
    arrival like the store's own ids.
    """
    landed = F.lpad(F.lower(F.hex(F.unix_seconds(landed_at))), 8, "0")
    return F.concat(landed, F.substring(digest, 1, 32))


def _blank_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def _body(keep: bool) -> list[str]:
    return ["body"] if keep else []


def distinct_parsed(parsed: DataFrame, id_col: str) -> DataFrame:
    """One row per distinct (path, body) of parsed documents, with its record id.

    Documents are parsed before this step, so the shuffle carries the parsed
    fields and a fixed-size digest, not the landed bodies. Exact copies parse
    identically; the earliest landing time names the id.
    """
    rest = [c for c in parsed.columns if c not in ("path", "_digest", "landed_at")]
    grouped = parsed.groupBy("path", "_digest").agg(
        F.min("landed_at").alias("landed_at"), F.first(F.struct(*rest)).alias("_r")
    )
    return grouped.select(
        "path", document_id(F.col("_digest"), F.col("landed_at")).alias(id_col), *[F.col(f"_r.{c}").alias(c) for c in rest]
    )


_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
_XML_PROLOG = r"^\s*(<\?xml[^>]*\?>)?\s*(<!DOCTYPE[^>\[]*(\[[^\]]*\])?[^>]*>)?"


def single_root(body: Column) -> Column:
    """True when only comments, instructions and white space follow the root element of an XML text.

    The parser never looks behind the root. Most documents end with the first
    end tag of their root's name, which settles it. Others are parsed once
    more inside an outer element, which must then have one child and no text.
    """
    name = F.regexp_extract(body, r"^\s*(?:<[?!][^>]*>\s*)*<([^\s/>]+)", 1)
    end_tag = F.concat(F.lit("</"), name, F.lit(">"))
    ends = F.position(end_tag, body) + F.length(end_tag) - 1 == F.length(F.regexp_replace(body, r"\s+$", ""))
    inside = F.concat(F.lit("<documents>"), F.regexp_replace(body, _XML_PROLOG, ""), F.lit("</documents>"))
    outer = F.from_xml(inside, "xs_any array<string>, _VALUE string, _corrupt_record string", _XML_OPTIONS)
    alone = (F.size(outer["xs_any"]) == 1) & F.coalesce(outer["_VALUE"].rlike(r"^\s*$"), F.lit(True))
    return F.when(ends, True).otherwise(F.coalesce(alone & outer["_corrupt_record"].isNull(), F.lit(False)))


def parse_status_xml(docs: DataFrame, keep_body: bool = False) -> DataFrame:
    """Status XML documents to snapshots, or to a reject reason.

    Columns: path, _digest, landed_at, timestamp, timestamp_unix, lines,
    reason. ``reason``
    is null for an accepted document, else ``malformed`` (not well-formed
    XML), ``no_timestamp`` or ``bad_time`` (invalid, skipped or repeated in
    New York). Texts keep their whitespace; an empty or missing child is
    null; no subway line gives an empty list. ``keep_body`` keeps the text, too.
    """
    parsed = F.from_xml(F.col("body"), STATUS_XML_SCHEMA, _XML_OPTIONS)
    d = docs.select(
        "path", document_digest(F.col("path"), F.col("body")).alias("_digest"), "landed_at", *_body(keep_body), parsed.alias("_x"),
        (~single_root(F.col("body"))).alias("_trailing"),
    )
    d = d.withColumn("timestamp", _blank_to_null(F.col("_x.timestamp")))
    d = with_local_epoch(d, "timestamp", "timestamp_unix")
    ts, epoch = F.col("timestamp"), F.col("timestamp_unix")
    entries = F.coalesce(F.col("_x.subway.line"), F.array())
    lines = F.transform(
        entries,
        lambda e: F.struct(
            _blank_to_null(e["name"]).alias("line"),
            _blank_to_null(e["status"]).alias("status"),
            _blank_to_null(e["text"]).alias("raw_text"),
        ),
    )
    malformed = F.col("_x").isNull() | F.col("_x._corrupt_record").isNotNull() | F.col("_trailing")
    reason = F.when(malformed, "malformed").when(ts.isNull(), "no_timestamp").when(epoch.isNull(), "bad_time")
    return d.select(
        "path",
        "_digest",
        "landed_at",
        *_body(keep_body),
        "timestamp",
        "timestamp_unix",
        lines.alias("lines"),
        reason.alias("reason"),
    )


def parse_forecast_json(docs: DataFrame, keep_body: bool = False) -> DataFrame:
    """Forecast JSON documents to flat observations, or to a reject reason.

    Columns: path, _digest, landed_at, the observation columns, extra,
    reason. ``reason`` is
    ``malformed`` (not a JSON object), ``no_currently`` or ``no_time``.
    ``extra`` maps every other key of ``currently`` to its value as text.
    ``keep_body`` keeps the text, too.
    """
    body = F.col("body")
    doc = F.from_json(body, FORECAST_SCHEMA, JSON_OPTIONS)
    loose = F.from_json(body, "currently map<string,string>", JSON_OPTIONS)
    declared = CURRENT_FIELDS + PLACE_FIELDS
    d = docs.select(
        "path",
        document_digest(F.col("path"), body).alias("_digest"),
        "landed_at",
        *_body(keep_body),
        is_json_object(body).alias("_obj"),
        doc.alias("_d"),
        loose["currently"].alias("_m"),
    )
    extra = F.map_filter(F.col("_m"), lambda k, v: ~k.isin(*declared))
    reason = (
        F.when(~F.col("_obj"), "malformed")
        .when(F.col("_d.currently").isNull(), "no_currently")
        .when(F.col("_d.currently.time").isNull(), "no_time")
    )
    return d.select(
        "path",
        "_digest",
        "landed_at",
        *_body(keep_body),
        *[F.col(f"_d.currently.{c}").alias(c) for c in CURRENT_FIELDS],
        F.col("_d.minutely.summary").alias("minute_status"),
        F.col("_d.latitude").alias("latitude"),
        F.col("_d.longitude").alias("longitude"),
        F.col("_d.timezone").alias("timezone"),
        extra.alias("extra"),
        reason.alias("reason"),
    )


def minute_forecasts(docs: DataFrame) -> DataFrame:
    """The minute-by-minute rain forecasts of accepted forecast documents, exact copies counted once.

    Columns: ``issued`` (the document's current time), ``time`` and ``probability``.
    """
    minutes = F.from_json("body", "minutely struct<data: array<struct<time: bigint, precipProbability: double>>>", JSON_OPTIONS)
    accepted = distinct_parsed(parse_forecast_json(docs, keep_body=True), "_id").where("reason IS NULL")
    return accepted.select(F.col("time").alias("issued"), F.inline(minutes["minutely"]["data"]).alias("time", "probability"))
