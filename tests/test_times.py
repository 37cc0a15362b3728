"""Local feed time parsing, New York epochs, buckets and landing times."""

import datetime as dt

import pytest

from transitwx.functions import times

# Feed time texts with the epoch they name in New York; None marks a rejected text.
CASES = [
    ("1/1/2018 12:00:00 AM", 1514782800),
    ("1/1/2018 12:00:00 PM", 1514826000),
    ("05/15/2018 01:02:03 PM", 1526403723),
    ("3/11/2018 1:59:59 AM", 1520751599),
    ("3/11/2018 2:30:00 AM", None),
    ("3/11/2018 3:00:00 AM", 1520751600),
    ("11/4/2018 12:59:59 AM", 1541307599),
    ("11/4/2018 1:30:00 AM", None),
    ("11/4/2018 2:00:00 AM", 1541314800),
    ("2/30/2018 1:00:00 AM", None),
    ("  7/16/2018  9:00:00 am ", 1531746000),
    ("7/16/2018 9:00:00 pM", 1531789200),
    ("1/1/2018 0:30:00 PM", None),
    ("1/1/2018 13:02:03 AM", None),
    ("1/1/2018 1:60:00 AM", None),
    ("13/1/2018 1:00:00 AM", None),
    ("1/1/2018 1:00 AM", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_local_to_epoch_in_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
        got = [r.e for r in df.select(times.local_to_epoch("t").alias("e")).collect()]
        staged = [r.epoch for r in times.with_local_epoch(df, "t", "epoch").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [e for _, e in CASES]
    assert staged == got


def test_parse_local_time_is_wall_clock(spark):
    df = spark.createDataFrame([("05/15/2018 01:02:03 PM",), ("3/11/2018 2:30:00 AM",), ("12/31/2019 12:59:59 am",)], "t string")
    got = [r.w for r in df.select(times.parse_local_time("t").alias("w")).collect()]
    # The skipped hour still names a wall-clock time; only the epoch rejects it.
    assert got == [dt.datetime(2018, 5, 15, 13, 2, 3), dt.datetime(2018, 3, 11, 2, 30), dt.datetime(2019, 12, 31, 0, 59, 59)]


def test_time_bucket_floors_below_zero(spark):
    df = spark.createDataFrame([(0,), (119,), (120,), (-1,), (None,)], "t bigint")
    got = [r.b for r in df.select(times.time_bucket("t", 120).alias("b")).collect()]
    assert got == [0, 0, 120, -120, None]


def test_epoch_to_local_follows_daylight_saving(spark):
    df = spark.createDataFrame([(1541307599,), (1541311200,), (1531746000,), (None,)], "t bigint")
    got = [r.w for r in df.select(times.epoch_to_local("t").alias("w")).collect()]
    assert got == [dt.datetime(2018, 11, 4, 0, 59, 59), dt.datetime(2018, 11, 4, 1, 0), dt.datetime(2018, 7, 16, 9, 0), None]


def test_landing_epoch_reads_hex_prefix(spark):
    df = spark.createDataFrame([("5a5382b00011000000000000",)], "oid string")
    assert df.select(times.landing_epoch("oid").alias("l")).first().l == 0x5A5382B0


def test_strict_times_fail_on_skipped_and_repeated_hours(spark):
    def epochs(text):
        df = spark.createDataFrame([(text,)], "t string")
        return [df.select(times.local_to_epoch("t", strict=True)).first()[0], times.with_local_epoch(df, "t", strict=True).first().epoch]

    assert epochs("3/11/2018 1:59:59 AM") == [1520751599] * 2
    assert epochs("no time") == epochs(None) == [None] * 2
    for text in ("3/11/2018 2:30:00 AM", "11/4/2018 1:30:00 AM"):
        with pytest.raises(Exception, match="is skipped or repeated in America/New_York"):
            epochs(text)
