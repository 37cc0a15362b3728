"""Delay text, status flags, cause keywords, rain and scaling."""


from transitwx.functions import flags


def test_delay_text_trims_spaces_only(spark):
    rows = [
        ("DELAYS", " \n a "),
        ("GOOD SERVICE", "x"),
        ("PLANNED WORK", "signal upgrade"),
        (" DELAYS ", " keep "),
        (None, " null status keeps text "),
        ("DELAYS", " nbsp "),
        ("DELAYS", None),
    ]
    df = spark.createDataFrame(rows, "status string, raw_text string")
    got = [r.d for r in df.select(flags.delay_text("status", "raw_text").alias("d")).collect()]
    assert got == ["\n a", None, None, "keep", "null status keeps text", " nbsp ", None]


def test_status_flags_are_exact(spark):
    df = spark.createDataFrame([("DELAYS",), ("Delays",), (" DELAYS ",), ("SERVICE CHANGE",), (None,)], "s string")
    got = df.select(flags.status_is("s", "DELAYS").alias("d"), flags.status_is("s", "SERVICE CHANGE").alias("c")).collect()
    assert [(r.d, r.c) for r in got] == [(1, 0), (0, 0), (0, 0), (0, 1), (0, 0)]


def test_keywords_match_anywhere_in_any_case(spark):
    df = spark.createDataFrame([("<b>Signal</b> problems",), ("Nypd on scene",), ("homesick",), (None,), ("SIGNALS, NYPD, sick",)], "t string")
    got = df.select(*[flags.keyword_flag("t", k).alias(n) for n, k in flags.CAUSE_KEYWORDS.items()]).collect()
    assert [tuple(r) for r in got] == [(1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (1, 1, 1)]


def test_rain_flag_skips_drizzle(spark):
    df = spark.createDataFrame([("Light Rain",), ("RAIN",), ("Drizzle",), (None,), ("light rain",)], "s string")
    assert [r.r for r in df.select(flags.rain_flag("s").alias("r")).collect()] == [1, 1, 0, 0, 1]


def test_scale_percent_keeps_nulls_and_integers(spark):
    df = spark.createDataFrame([(0.07, 0), (None, None)], "p double, i int")
    got = df.select(flags.scale_percent("p").alias("p"), flags.scale_percent("i").alias("i")).collect()
    assert got[0].p == 0.07 * 100 and got[0].i == 0.0
    assert got[1].p is None and got[1].i is None
