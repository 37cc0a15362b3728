"""Decoding of GTFS-realtime ``FeedMessage`` payloads into typed columns.

Spark has no built-in protobuf decoder without the ``spark-protobuf``
package, so payloads are decoded in ``mapInArrow``: each task builds the
message class once from a descriptor (the subset of the public
GTFS-realtime schema that the jobs read; other fields are kept as unknown
fields and ignored), decodes its Arrow batch, and returns one row per fetch
with the entities as an array of structs. Everything downstream (route
filters, counts, latest positions) is ordinary Spark over those columns.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field numbers and types of the GTFS-realtime messages read here, as the
# public specification defines them: (name, number, type, message type).
_MESSAGES = {
    "FeedMessage": [("header", 1, "message", "FeedHeader"), ("entity", 2, "repeated", "FeedEntity")],
    "FeedHeader": [("gtfs_realtime_version", 1, "string", None), ("incrementality", 2, "int32", None), ("timestamp", 3, "uint64", None)],
    "FeedEntity": [
        ("id", 1, "string", None),
        ("is_deleted", 2, "bool", None),
        ("trip_update", 3, "message", "TripUpdate"),
        ("vehicle", 4, "message", "VehiclePosition"),
        ("alert", 5, "message", "Alert"),
    ],
    "TripUpdate": [
        ("trip", 1, "message", "TripDescriptor"),
        ("stop_time_update", 2, "repeated", "StopTimeUpdate"),
        ("timestamp", 4, "uint64", None),
    ],
    "StopTimeUpdate": [
        ("stop_sequence", 1, "uint32", None),
        ("arrival", 2, "message", "StopTimeEvent"),
        ("departure", 3, "message", "StopTimeEvent"),
        ("stop_id", 4, "string", None),
    ],
    "StopTimeEvent": [("delay", 1, "int32", None), ("time", 2, "int64", None)],
    "VehiclePosition": [
        ("trip", 1, "message", "TripDescriptor"),
        ("current_stop_sequence", 3, "uint32", None),
        ("current_status", 4, "int32", None),
        ("timestamp", 5, "uint64", None),
        ("stop_id", 7, "string", None),
    ],
    "Alert": [("header_text", 10, "message", "TranslatedString")],
    "TranslatedString": [("translation", 1, "repeated", "Translation")],
    "Translation": [("text", 1, "string", None), ("language", 2, "string", None)],
    "TripDescriptor": [
        ("trip_id", 1, "string", None),
        ("start_time", 2, "string", None),
        ("start_date", 3, "string", None),
        ("route_id", 5, "string", None),
    ],
}

_PACKAGE = "transit_realtime"


def _feed_message_class():
    """Builds the FeedMessage class from the field table above (proto2, all optional)."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fd = descriptor_pb2.FileDescriptorProto(name="gtfs_realtime_subset.proto", package=_PACKAGE, syntax="proto2")
    types = {
        "string": descriptor_pb2.FieldDescriptorProto.TYPE_STRING,
        "int32": descriptor_pb2.FieldDescriptorProto.TYPE_INT32,
        "int64": descriptor_pb2.FieldDescriptorProto.TYPE_INT64,
        "uint32": descriptor_pb2.FieldDescriptorProto.TYPE_UINT32,
        "uint64": descriptor_pb2.FieldDescriptorProto.TYPE_UINT64,
        "bool": descriptor_pb2.FieldDescriptorProto.TYPE_BOOL,
    }
    for msg_name, fields in _MESSAGES.items():
        m = fd.message_type.add(name=msg_name)
        for name, number, kind, ref in fields:
            f = m.field.add(name=name, number=number)
            if kind in ("message", "repeated"):
                f.type = descriptor_pb2.FieldDescriptorProto.TYPE_MESSAGE
                f.type_name = f".{_PACKAGE}.{ref}"
                f.label = (
                    descriptor_pb2.FieldDescriptorProto.LABEL_REPEATED
                    if kind == "repeated"
                    else descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL
                )
            else:
                f.type = types[kind]
                f.label = descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fd)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{_PACKAGE}.FeedMessage"))


TRIP = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("start_date", T.StringType()),
    ]
)

STOP_TIME_UPDATE = T.StructType(
    [
        T.StructField("stop_sequence", T.LongType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("arrival_time", T.LongType()),
    ]
)

ENTITY = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField(
            "trip_update",
            T.StructType([T.StructField("trip", TRIP), T.StructField("stop_time_updates", T.ArrayType(STOP_TIME_UPDATE))]),
        ),
        T.StructField(
            "vehicle",
            T.StructType(
                [
                    T.StructField("trip", TRIP),
                    T.StructField("stop_id", T.StringType()),
                    T.StructField("current_stop_sequence", T.LongType()),
                    T.StructField("current_status", T.IntegerType()),
                    T.StructField("timestamp", T.LongType()),
                ]
            ),
        ),
        T.StructField("alert", T.StructType([T.StructField("text", T.StringType())])),
    ]
)

DECODED_FEED = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload_digest", T.StringType()),
        T.StructField("reject", T.StringType()),
        T.StructField("header_timestamp", T.LongType()),
        T.StructField("entities", T.ArrayType(ENTITY)),
    ]
)


#: A task holds decoded entities of so many payload bytes, or so many payloads, at once.
#: As Python objects they take about fifty times the space of their payloads.
DECODED_BYTES = 1 << 19
DECODED_ROWS = 1000


def _opt(msg, field: str):
    return getattr(msg, field) if msg.HasField(field) else None


def _trip(parent, field: str = "trip"):
    if not parent.HasField(field):
        return None
    t = getattr(parent, field)
    return {"route_id": _opt(t, "route_id"), "trip_id": _opt(t, "trip_id"), "start_date": _opt(t, "start_date")}


def _entity(position: int, e) -> dict:
    trip_update = vehicle = alert = None
    if e.HasField("trip_update"):
        tu = e.trip_update
        stops = [
            {
                "stop_sequence": _opt(s, "stop_sequence"),
                "stop_id": _opt(s, "stop_id"),
                "arrival_time": _opt(s.arrival, "time") if s.HasField("arrival") else None,
            }
            for s in tu.stop_time_update
        ]
        trip_update = {"trip": _trip(tu), "stop_time_updates": stops}
    if e.HasField("vehicle"):
        v = e.vehicle
        vehicle = {
            "trip": _trip(v),
            "stop_id": _opt(v, "stop_id"),
            "current_stop_sequence": _opt(v, "current_stop_sequence"),
            "current_status": _opt(v, "current_status"),
            "timestamp": _opt(v, "timestamp"),
        }
    if e.HasField("alert"):
        text = None
        a = e.alert
        if a.HasField("header_text") and len(a.header_text.translation) > 0:
            text = _opt(a.header_text.translation[0], "text")
        alert = {"text": text}
    return {
        "position": position,
        "id": _opt(e, "id"),
        "trip_update": trip_update,
        "vehicle": vehicle,
        "alert": alert,
    }


def _ship_by_value() -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_payload(feed_message_class, payload: bytes | None) -> tuple[str | None, int | None, list | None]:
    """(reject reason, header timestamp, entities) of one payload.

    A payload that does not parse completely, or parses without a header,
    is rejected; nothing of it is returned.
    """
    if not payload:
        return "empty", None, None
    msg = feed_message_class()
    try:
        msg.ParseFromString(payload)
    except Exception:
        return "undecodable", None, None
    if not msg.HasField("header"):
        return "no_header", None, None
    return None, _opt(msg.header, "timestamp"), [_entity(i, e) for i, e in enumerate(msg.entity)]


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark.sql.pandas.types import to_arrow_schema

    cls = _feed_message_class()
    schema = to_arrow_schema(DECODED_FEED)
    rows, size = [], 0
    for batch in batches:
        keys = zip(*(batch.column(c) for c in ("fetch_id", "feed", "fetched_at", "payload_digest", "payload")))
        for fetch_id, feed, fetched_at, digest, payload in keys:
            data = payload.as_py()
            reject, ts, entities = decode_payload(cls, data)
            rows.append(
                {
                    "fetch_id": fetch_id.as_py(),
                    "feed": feed.as_py(),
                    "fetched_at": fetched_at.as_py(),
                    "payload_digest": digest.as_py(),
                    "reject": reject,
                    "header_timestamp": ts,
                    "entities": entities,
                }
            )
            size += len(data or b"")
            if size >= DECODED_BYTES or len(rows) >= DECODED_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def decode_feeds(feeds: DataFrame) -> DataFrame:
    """One row per fetch: payload digest, ``reject`` (null when decoded), header timestamp, entities.

    Runs as Arrow batches in Python workers, partitioned like the input, so
    decoding scales with the number of tasks and never meets the driver. The
    decoder ships with the task (pickled by value), so workers need only
    ``google.protobuf`` and ``pyarrow``, not this package.
    """
    _ship_by_value()
    keyed = feeds.select("fetch_id", "feed", "fetched_at", F.sha2("payload", 256).alias("payload_digest"), "payload")
    return keyed.mapInArrow(_decode_batches, DECODED_FEED)
