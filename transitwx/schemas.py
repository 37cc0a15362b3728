"""Declared schemas of every stored dataset.

Every reader in the library passes one of these to ``spark.read.schema`` so no
job depends on schema inference, and every writer produces exactly these
columns in this order.
"""

from pyspark.sql import types as T

LINE_ENTRY = T.StructType(
    [
        T.StructField("line", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("raw_text", T.StringType()),
    ]
)

LINES = T.ArrayType(LINE_ENTRY)

# One stored poll of the subway status feed.
STATUS_SNAPSHOT = T.StructType(
    [
        T.StructField("oid", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("timestamp_unix", T.LongType()),
        T.StructField("lines", LINES),
    ]
)

# Landed documents: the raw payload of one poll, as a file body.
LANDED_DOCUMENT = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The measures of one weather reading, in stored column order.
WEATHER_MEASURES = [
    ("summary", T.StringType()),
    ("precipProbability", T.DoubleType()),
    ("precipIntensity", T.DoubleType()),
    ("humidity", T.DoubleType()),
    ("temperature", T.DoubleType()),
    ("ozone", T.DoubleType()),
]

WEATHER_PLACE = [
    ("minute_status", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("timezone", T.StringType()),
]

# One stored weather reading at the fixed place.
WEATHER_OBS = T.StructType(
    [T.StructField("_id", T.StringType()), T.StructField("time", T.LongType())]
    + [T.StructField(n, t) for n, t in WEATHER_MEASURES + WEATHER_PLACE]
    + [T.StructField("extra", T.MapType(T.StringType(), T.StringType()))]
)

WEATHER_OBS_FLAT = T.StructType([f for f in WEATHER_OBS.fields if f.name != "extra"])

# The status topic as landed by a message broker.
RAW_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The fields a status message carries, as a JSON object.
SNAPSHOT_MESSAGE = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("timestamp_unix", T.LongType()),
        T.StructField("oid", T.StringType()),
        T.StructField("lines", LINES),
    ]
)

REALTIME_FEED = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

EXTRACT_CURSOR = T.StructType(
    [
        T.StructField("last_timestamp_unix", T.LongType()),
        T.StructField("run_complete_timestamp", T.TimestampType()),
    ]
)

MESSAGE = T.StructType(
    [T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())]
)

# Stored tables by name.
TABLES = {
    "status_snapshots": STATUS_SNAPSHOT,
    "status_xml": LANDED_DOCUMENT,
    "weather_obs": WEATHER_OBS,
    "weather_json": LANDED_DOCUMENT,
    "raw_messages": RAW_MESSAGE,
    "realtime_feeds": REALTIME_FEED,
    "realtime_polls": REALTIME_FEED,
    "extract_cursor": EXTRACT_CURSOR,
}

# Columns of an enriched line row, in order.
ENRICHED_COLUMNS = [
    "rounded_timestamp",
    "timestamp",
    "timestamp_unix_mta",
    "line",
    "status",
    "timestamp_unix_weather",
    "summary",
    "precipProbability",
    "precipIntensity",
    "humidity",
    "temperature",
    "ozone",
    "minute_status",
    "latitude",
    "longitude",
    "timezone",
    "delay_text",
    "delay",
    "service_change",
    "raining",
    "precip_proba_scaled",
    "precip_inten_scaled",
    "humidity_scaled",
    "signal_problem",
    "nypd_related",
    "sick_passenger",
]

ENRICHED = T.StructType(
    [
        T.StructField("rounded_timestamp", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("timestamp_unix_mta", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("timestamp_unix_weather", T.LongType()),
    ]
    + [T.StructField(n, t) for n, t in WEATHER_MEASURES + WEATHER_PLACE]
    + [
        T.StructField("delay_text", T.StringType()),
        T.StructField("delay", T.IntegerType()),
        T.StructField("service_change", T.IntegerType()),
        T.StructField("raining", T.IntegerType()),
        T.StructField("precip_proba_scaled", T.DoubleType()),
        T.StructField("precip_inten_scaled", T.DoubleType()),
        T.StructField("humidity_scaled", T.DoubleType()),
        T.StructField("signal_problem", T.IntegerType()),
        T.StructField("nypd_related", T.IntegerType()),
        T.StructField("sick_passenger", T.IntegerType()),
    ]
)
