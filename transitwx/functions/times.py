"""Time expressions for the status feed's local time text and epoch seconds.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation, and none depends on the session time zone: wall-clock values
are ``timestamp_ntz`` and zones are always named explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitwx.functions.util import as_col

NEW_YORK = "America/New_York"

# The status feed writes its local time as M/d/yyyy h:mm:ss AM|PM; month, day
# and hour may be zero-padded and the marker may be in any case.
LOCAL_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])$"


def collapse_whitespace(c) -> Column:
    """Whitespace runs become one space; edge spaces are removed."""
    return F.trim(F.regexp_replace(as_col(c), r"\s+", " "))


def parse_local_time(text) -> Column:
    """Feed time text to the wall-clock ``timestamp_ntz`` it names, else null.

    Hours run 1 to 12 with 12 AM as hour 0 and 12 PM as hour 12; minutes and
    seconds are two digits below 60; the date must exist.
    """
    norm = collapse_whitespace(text)

    def part(i: int) -> Column:
        return F.regexp_extract(norm, LOCAL_TIME_PATTERN, i).try_cast("int")

    hour12 = part(4)
    is_pm = F.upper(F.regexp_extract(norm, LOCAL_TIME_PATTERN, 7)) == F.lit("PM")
    hour24 = (
        F.when((hour12 < 1) | (hour12 > 12), F.lit(None).cast("int"))
        .when(is_pm, F.when(hour12 == 12, 12).otherwise(hour12 + 12))
        .otherwise(F.when(hour12 == 12, 0).otherwise(hour12))
    )
    minute, second = part(5), part(6)
    valid = norm.rlike(LOCAL_TIME_PATTERN) & (minute < 60) & (second < 60)
    return F.when(
        valid,
        F.try_make_timestamp_ntz(part(3), part(1), part(2), hour24, minute, second),
    )


def _epoch_origin() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _timestampdiff_seconds(ntz: Column) -> Column:
    return F.timestamp_diff("SECOND", _epoch_origin(), ntz)


def ntz_to_epoch(ntz) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a wall-clock value read as UTC."""
    return _timestampdiff_seconds(as_col(ntz))


def epoch_to_utc_ntz(epoch) -> Column:
    """Epoch seconds to the UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", as_col(epoch), _epoch_origin())


def _epoch_or_reject(utc: Column, certain: Column, wall: Column, zone: str, strict: bool) -> Column:
    epoch = F.when(certain, _timestampdiff_seconds(utc))
    if not strict:
        return epoch
    message = F.concat(wall.cast("string"), F.lit(f" is skipped or repeated in {zone}"))
    return epoch.when(wall.isNotNull(), F.raise_error(message).cast("bigint"))


def wall_to_epoch(wall, zone: str = NEW_YORK, strict: bool = False) -> Column:
    """Epoch seconds of a wall-clock time in ``zone``.

    Null when the zone skips that wall time (spring gap) or shows it twice
    (autumn overlap), as one-hour daylight-saving shifts do. With ``strict``
    such a time fails the query instead.
    """
    w = as_col(wall)
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), w)

    def back(x: Column) -> Column:
        return F.convert_timezone(F.lit("UTC"), F.lit(zone), x)

    hour = F.expr("INTERVAL 1 HOUR")
    exists = back(utc) == w
    repeated = (back(utc - hour) == w) | (back(utc + hour) == w)
    return _epoch_or_reject(utc, exists & ~repeated, w, zone, strict)


def local_to_epoch(text, zone: str = NEW_YORK, strict: bool = False) -> Column:
    """Feed time text read as wall time in ``zone``, to epoch seconds or null; ``strict`` as in ``wall_to_epoch``."""
    return wall_to_epoch(parse_local_time(text), zone, strict)


def epoch_to_instant(epoch) -> Column:
    """Epoch seconds to a ``timestamp`` instant; null stays null."""
    return F.timestamp_seconds(as_col(epoch))


def epoch_to_local(epoch, zone: str = NEW_YORK) -> Column:
    """Epoch seconds to the wall-clock ``timestamp_ntz`` in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_to_utc_ntz(epoch))


def local_date(epoch, zone: str = NEW_YORK) -> Column:
    """Calendar date in ``zone`` of an epoch second."""
    return F.to_date(epoch_to_local(epoch, zone))


def time_bucket(epoch, width: int = 120) -> Column:
    """Greatest multiple of ``width`` not above the epoch; null stays null."""
    e = as_col(epoch).cast("long")
    return e - F.pmod(e, F.lit(width).cast("long"))


def landing_epoch(object_id) -> Column:
    """Landing time of a stored record: its id's first 8 hex digits as seconds."""
    return F.conv(F.substring(as_col(object_id), 1, 8), 16, 10).cast("long")


def with_local_epoch(
    df: DataFrame,
    text_col: str,
    epoch_col: str | None = "epoch",
    local_col: str | None = None,
    zone: str = NEW_YORK,
    strict: bool = False,
) -> DataFrame:
    """Adds the parsed wall time and/or its epoch seconds of a feed time text column.

    Same results as ``parse_local_time`` and ``local_to_epoch``, computed in
    stages: each intermediate value is a column of its own, so the generated
    code evaluates every regular expression and zone conversion once per row
    instead of once per use.
    """
    norm = "_lt_norm"
    d = df.withColumn(norm, collapse_whitespace(text_col))
    parts = [F.regexp_extract(F.col(norm), LOCAL_TIME_PATTERN, i) for i in range(1, 8)]
    d = d.withColumn("_lt_ok", F.col(norm).rlike(LOCAL_TIME_PATTERN)).withColumn("_lt_p", F.array(*parts))
    p = [F.col("_lt_p")[i] for i in range(7)]
    hour12 = p[3].try_cast("int")
    is_pm = F.upper(p[6]) == F.lit("PM")
    hour24 = (
        F.when((hour12 < 1) | (hour12 > 12), F.lit(None).cast("int"))
        .when(is_pm, F.when(hour12 == 12, 12).otherwise(hour12 + 12))
        .otherwise(F.when(hour12 == 12, 0).otherwise(hour12))
    )
    minute, second = p[4].try_cast("int"), p[5].try_cast("int")
    wall = F.when(
        F.col("_lt_ok") & (minute < 60) & (second < 60),
        F.try_make_timestamp_ntz(p[2].try_cast("int"), p[0].try_cast("int"), p[1].try_cast("int"), hour24, minute, second),
    )
    d = d.withColumn("_lt_wall", wall)
    temps = [norm, "_lt_ok", "_lt_p", "_lt_wall"]
    if epoch_col:
        w = F.col("_lt_wall")
        d = d.withColumn("_lt_utc", F.convert_timezone(F.lit(zone), F.lit("UTC"), w))
        u = F.col("_lt_utc")

        def back(x: Column) -> Column:
            return F.convert_timezone(F.lit("UTC"), F.lit(zone), x)

        hour = F.expr("INTERVAL 1 HOUR")
        ok = (back(u) == w) & ~((back(u - hour) == w) | (back(u + hour) == w))
        d = d.withColumn(epoch_col, _epoch_or_reject(u, ok, w, zone, strict))
        temps.append("_lt_utc")
    if local_col:
        d = d.withColumn(local_col, F.col("_lt_wall"))
    return d.drop(*temps)
