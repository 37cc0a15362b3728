"""Document ingest against Python's own XML and JSON parsers over the landed tables."""

import datetime as dt
import json
import os
import re
import xml.etree.ElementTree as ET
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from transitwx.plans.ingest import parsed_forecasts, parsed_status
from transitwx.sources.tables import read_table

NY = ZoneInfo("America/New_York")
PATTERN = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])$")


def strict_epoch(text):
    """Epoch of a feed time text in New York, None when invalid, skipped or repeated."""
    m = PATTERN.match(re.sub(r"\s+", " ", text).strip(" "))
    if not m:
        return None
    mo, d, y, h, mi, s, ap = m.groups()
    h, mi, s = int(h), int(mi), int(s)
    if not 1 <= h <= 12 or mi > 59 or s > 59:
        return None
    h = (h % 12) + (12 if ap.upper() == "PM" else 0)
    try:
        wall = dt.datetime(int(y), int(mo), int(d), h, mi, s)
    except ValueError:
        return None
    epochs = set()
    for fold in (0, 1):
        aware = wall.replace(tzinfo=NY, fold=fold)
        back = dt.datetime.fromtimestamp(aware.timestamp(), NY).replace(tzinfo=None)
        if back == wall:
            epochs.add(int(aware.timestamp()))
    return epochs.pop() if len(epochs) == 1 else None


def expected_status(body):
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return "malformed", None
    ts_el = root.find("timestamp")
    ts = ts_el.text if ts_el is not None else None
    if not ts:
        return "no_timestamp", None
    epoch = strict_epoch(ts)
    if epoch is None:
        return "bad_time", None

    def child(el, name):
        c = el.find(name)
        return c.text if c is not None and c.text else None

    lines = [(child(e, "name"), child(e, "status"), child(e, "text")) for e in root.findall("subway/line")]
    return None, (ts, epoch, lines)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_ingest_matches_python_parser(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    table = pq.read_table(os.path.join(d, "status_xml.parquet")).to_pylist()
    want = {}
    for r in table:
        want[(r["path"], r["body"])] = expected_status(r["body"])
    got = parsed_status(read_table(spark, d, "status_xml")).collect()
    assert len(got) == len(want)
    by_path = {}
    for (path, body), v in want.items():
        by_path.setdefault(path, []).append(v)
    for g in got:
        options = by_path[g.path]
        actual = (g.reason, None if g.reason else (g.timestamp, g.timestamp_unix, [tuple(e) for e in g.lines]))
        assert actual in options, (g.path, actual, options)


def expected_forecast(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    cur = doc.get("currently")
    if not isinstance(cur, dict):
        return "no_currently", None
    t = cur.get("time")
    if not isinstance(t, int) or isinstance(t, bool):
        return "no_time", None
    def num(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    minutely = doc.get("minutely")
    declared = {"time", "summary", "precipProbability", "precipIntensity", "humidity", "temperature", "ozone",
                "minute_status", "latitude", "longitude", "timezone"}
    extra = {k for k in cur if k not in declared}
    return None, (
        t, cur.get("summary"), num(cur.get("precipProbability")), num(cur.get("precipIntensity")),
        num(cur.get("humidity")), num(cur.get("temperature")), num(cur.get("ozone")),
        minutely.get("summary") if isinstance(minutely, dict) else None,
        num(doc.get("latitude")), num(doc.get("longitude")), doc.get("timezone"), extra,
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_ingest_matches_python_parser(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    table = pq.read_table(os.path.join(d, "weather_json.parquet")).to_pylist()
    want = {}
    for r in table:
        want.setdefault(r["path"], []).append(expected_forecast(r["body"]))
    got = parsed_forecasts(read_table(spark, d, "weather_json")).collect()
    assert len(got) == len({(r["path"], r["body"]) for r in table})
    for g in got:
        actual = (g.reason, None if g.reason else (
            g.time, g.summary, g.precipProbability, g.precipIntensity, g.humidity, g.temperature, g.ozone,
            g.minute_status, g.latitude, g.longitude, g.timezone, set(g.extra or {}),
        ))
        assert actual in want[g.path], (g.path, actual, want[g.path])
