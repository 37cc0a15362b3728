"""Reports over the enriched rows: the rain question and the dashboard panels.

Every report is one or two aggregations over the processed rows; partial
aggregation runs before each shuffle, so no group, however hot, reaches a
single task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitwx.functions.text import letter_terms, normalize_notice, strip_markup
from transitwx.functions.times import epoch_to_local, time_bucket
from transitwx.plans.enrichment import enriched_causes, enriched_rows, enriched_statuses
from transitwx.plans.line_history import disruption_episodes, timed_rows

PANEL_WIDTH = 3600
TOP_TEXTS = 20


def _rows() -> Column:
    return F.count(F.lit(1)).alias("rows")


def _sum(c: str, name: str) -> Column:
    return F.sum(c).cast("long").alias(name)


def in_time_range(rows: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Rows whose feed time, in epoch seconds, lies in [start, end).

    An open side has no bound; with both open, rows without a feed time stay too.
    """
    if start is not None:
        rows = rows.where(F.col("timestamp_unix_mta") >= start)
    if end is not None:
        rows = rows.where(F.col("timestamp_unix_mta") < end)
    return rows


def rain_split(rows: DataFrame) -> DataFrame:
    """Per value of ``raining``: rows, disruption sums and rates, rows without weather."""
    return rows.groupBy("raining").agg(
        _rows(),
        _sum("service_change", "service_changes"),
        _sum("delay", "delays"),
        (F.sum("service_change") / F.count(F.lit(1))).alias("service_change_rate"),
        (F.sum("delay") / F.count(F.lit(1))).alias("delay_rate"),
        F.count_if(F.col("timestamp_unix_weather").isNull()).cast("long").alias("rows_without_weather"),
    )


def disruptions_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are trains disrupted more when it rains? Counts and rates by rain flag."""
    return rain_split(enriched_statuses(spark, data_dir))


def hourly_panels(rows: DataFrame, width: int = PANEL_WIDTH) -> DataFrame:
    """The measures of all time-bucket panels, from one pass over the rows."""
    sums = ["service_change", "delay", "signal_problem", "nypd_related", "sick_passenger", "raining"]
    names = ["service_changes", "delays", "signal_problems", "nypd_related", "sick_passengers", "raining_rows"]
    means = ["temperature", "humidity_scaled", "ozone", "precip_proba_scaled", "precip_inten_scaled"]
    return _panel(rows, width, *[_sum(c, n) for c, n in zip(sums, names)], *[F.avg(c).alias(f"avg_{c}") for c in means])


def _panel(rows: DataFrame, width: int, *measures: Column) -> DataFrame:
    """Per time bucket of ``timestamp_unix_mta``; null times form one group."""
    return rows.groupBy(time_bucket("timestamp_unix_mta", width).alias("bucket_start")).agg(_rows(), *measures)


def temperature_panel(rows: DataFrame, width: int = PANEL_WIDTH) -> DataFrame:
    return _panel(
        rows, width, F.avg("temperature").alias("avg_temperature"),
        _sum("service_change", "service_changes"), _sum("delay", "delays"),
    )


def humidity_ozone_panel(rows: DataFrame, width: int = PANEL_WIDTH) -> DataFrame:
    return _panel(rows, width, F.avg("humidity_scaled").alias("avg_humidity_scaled"), F.avg("ozone").alias("avg_ozone"))


def delay_type_panel(rows: DataFrame, width: int = PANEL_WIDTH) -> DataFrame:
    return _panel(
        rows, width, _sum("signal_problem", "signal_problems"),
        _sum("nypd_related", "nypd_related"), _sum("sick_passenger", "sick_passengers"),
    )


def rain_signal_panel(rows: DataFrame, width: int = PANEL_WIDTH) -> DataFrame:
    return _panel(
        rows, width, _sum("raining", "raining_rows"), _sum("signal_problem", "signal_problems"),
        F.avg("precip_proba_scaled").alias("avg_precip_proba_scaled"),
        F.avg("precip_inten_scaled").alias("avg_precip_inten_scaled"),
    )


def temperature_vs_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: per hour, mean temperature beside service-change and delay counts."""
    return temperature_panel(enriched_statuses(spark, data_dir))


def humidity_and_ozone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: per hour, mean scaled humidity and mean ozone."""
    return humidity_ozone_panel(enriched_statuses(spark, data_dir))


def delay_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: per hour, signal, police and sick-passenger counts; causes may overlap."""
    return delay_type_panel(enriched_causes(spark, data_dir))


def rain_and_signal_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: per hour, rain and signal counts with mean scaled precipitation."""
    return rain_signal_panel(enriched_causes(spark, data_dir))


# The saved dashboard as exported: (panel id, panelIndex, row, col, size_x, size_y).
DASHBOARD_PANELS = [
    ("Temp-slash-ServiceChange-slash-Delays", 3, 1, 8, 5, 6),
    ("Humidity-and-Ozone", 4, 7, 1, 12, 8),
    ("Distribution-of-Delay-Types", 9, 15, 1, 12, 5),
    ("Rain-and-Signal-Problems", 10, 20, 1, 12, 5),
    ("Raining-questionmark-", 11, 1, 1, 7, 6),
]


def _long(df: DataFrame, panel: str, index: int, group_col: str, measures: list[str]) -> DataFrame:
    """A panel's rows in long form: one row per group and measure."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    )
    return df.select(
        F.lit(panel).alias("panel"),
        F.lit(index).alias("panel_index"),
        F.lit(group_col).alias("group_by"),
        F.col(group_col).cast("long").alias("group_value"),
        stacked.alias("_m"),
    ).select("panel", "panel_index", "group_by", "group_value", "_m.measure", "_m.value")


def export_panels(rows: DataFrame, width: int = PANEL_WIDTH) -> DataFrame:
    """The five saved panels over all of ``rows``, in long form."""
    parts = [
        _long(temperature_panel(rows, width), DASHBOARD_PANELS[0][0], DASHBOARD_PANELS[0][1], "bucket_start",
              ["rows", "avg_temperature", "service_changes", "delays"]),
        _long(humidity_ozone_panel(rows, width), DASHBOARD_PANELS[1][0], DASHBOARD_PANELS[1][1], "bucket_start",
              ["rows", "avg_humidity_scaled", "avg_ozone"]),
        _long(delay_type_panel(rows, width), DASHBOARD_PANELS[2][0], DASHBOARD_PANELS[2][1], "bucket_start",
              ["rows", "signal_problems", "nypd_related", "sick_passengers"]),
        _long(rain_signal_panel(rows, width), DASHBOARD_PANELS[3][0], DASHBOARD_PANELS[3][1], "bucket_start",
              ["rows", "raining_rows", "signal_problems", "avg_precip_proba_scaled", "avg_precip_inten_scaled"]),
        _long(rain_split(rows), DASHBOARD_PANELS[4][0], DASHBOARD_PANELS[4][1], "raining",
              ["rows", "service_changes", "delays", "service_change_rate", "delay_rate", "rows_without_weather"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_export_panels(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """The five saved dashboard panels, long form: panel, group, measure, value.

    The saved dashboard stores no time range, so by default all rows count.
    """
    return export_panels(in_time_range(enriched_causes(spark, data_dir), start, end))


def _rate(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows that found a weather reading."""
    return enriched_statuses(spark, data_dir).where(F.col("timestamp_unix_weather").isNotNull())


def wet_dry_counts(rows: DataFrame) -> DataFrame:
    wet = F.col("raining") == 1
    return rows.groupBy("line").agg(
        F.count_if(wet).cast("long").alias("wet_rows"),
        F.count_if(~wet).cast("long").alias("dry_rows"),
        F.sum(F.when(wet, F.col("delay")).otherwise(0)).cast("long").alias("wet_delays"),
        F.sum(F.when(~wet, F.col("delay")).otherwise(0)).cast("long").alias("dry_delays"),
    )


def rain_delay_lift_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, wet and dry delay rates over rows with weather, and their ratio."""
    c = wet_dry_counts(matched_rows(spark, data_dir))
    wet_rate = _rate(F.col("wet_delays"), F.col("wet_rows"))
    dry_rate = _rate(F.col("dry_delays"), F.col("dry_rows"))
    return c.select(
        "line", "wet_rows", "dry_rows", "wet_delays", "dry_delays",
        wet_rate.alias("wet_rate"), dry_rate.alias("dry_rate"),
        F.when(dry_rate != 0, wet_rate / dry_rate).alias("lift"),
    )


def rain_delay_lift_interval(spark: SparkSession, data_dir: str, z: float = 1.96) -> DataFrame:
    """Per line, wet minus dry delay rate with a normal-approximation interval."""
    c = wet_dry_counts(matched_rows(spark, data_dir)).where((F.col("wet_rows") > 0) & (F.col("dry_rows") > 0))
    p1 = F.col("wet_delays") / F.col("wet_rows")
    p0 = F.col("dry_delays") / F.col("dry_rows")
    se = F.sqrt(p1 * (1 - p1) / F.col("wet_rows") + p0 * (1 - p0) / F.col("dry_rows"))
    return c.select(
        "line",
        F.col("wet_rows").alias("n1"),
        F.col("dry_rows").alias("n0"),
        (p1 - p0).alias("diff"),
        (p1 - p0 - z * se).alias("low"),
        (p1 - p0 + z * se).alias("high"),
    )


def delay_rate_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and New York hour of day: rows, delays, service changes, delay rate."""
    rows = timed_rows(spark, data_dir)
    return (
        rows.groupBy("line", F.hour(epoch_to_local("timestamp_unix_mta")).alias("local_hour"))
        .agg(_rows(), _sum("delay", "delays"), _sum("service_change", "service_changes"))
        .withColumn("delay_rate", F.col("delays") / F.col("rows"))
    )


def date_month(time_col: str) -> Column:
    """The New York month of an epoch time, as yyyy-MM."""
    return F.date_format(epoch_to_local(time_col), "yyyy-MM")


def monthly_weather_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly per-line disruptions, rain exposure and weather coverage."""
    rows = timed_rows(spark, data_dir)
    matched = F.col("timestamp_unix_weather").isNotNull()
    wet = F.col("raining") == 1
    dry = matched & (F.col("raining") == 0)
    agg = rows.groupBy(
        "line", date_month("timestamp_unix_mta").alias("month")
    ).agg(
        _rows(),
        _sum("delay", "delays"),
        _sum("service_change", "service_changes"),
        _sum("raining", "raining_rows"),
        F.count_if(matched).cast("long").alias("matched_rows"),
        F.sum(F.when(wet, F.col("delay")).otherwise(0)).alias("_wet_delays"),
        F.sum(F.when(dry, F.col("delay")).otherwise(0)).alias("_dry_delays"),
        F.count_if(dry).alias("_dry_rows"),
    )
    return agg.select(
        "line", "month", "rows", "delays", "service_changes", "raining_rows", "matched_rows",
        _rate(F.col("_wet_delays"), F.col("raining_rows")).alias("wet_delay_rate"),
        _rate(F.col("_dry_delays"), F.col("_dry_rows")).alias("dry_delay_rate"),
    )


def weather_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, Pearson correlation of scaled precipitation probability and the delay flag."""
    rows = enriched_statuses(spark, data_dir).where(F.col("precip_proba_scaled").isNotNull())
    agg = rows.groupBy("line").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("precip_proba_scaled", "delay").alias("_corr"),
        (F.min("precip_proba_scaled") == F.max("precip_proba_scaled")).alias("_flat_x"),
        (F.min("delay") == F.max("delay")).alias("_flat_y"),
    )
    return agg.select(
        "line", "n", F.when((F.col("n") >= 2) & ~F.col("_flat_x") & ~F.col("_flat_y"), F.col("_corr")).alias("corr")
    )


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows that carry a delay text, with the normalised text."""
    rows = enriched_rows(spark, data_dir).where(F.col("delay_text").isNotNull())
    return rows.withColumn("text_norm", normalize_notice("delay_text"))


def delay_text_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised delay notices: how often, on how many lines, first and last seen."""
    return notices(spark, data_dir).groupBy("text_norm").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("line").alias("lines"),
        F.min("timestamp_unix_mta").alias("first_seen"),
        F.max("timestamp_unix_mta").alias("last_seen"),
    )


def delay_cause_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the words of delay notices with markup removed: occurrences and rows containing them.

    There is one row per line and time, so each row by itself tells which words
    it contains, and only sums per line and word are kept and shuffled.
    """
    rows = enriched_rows(spark, data_dir).where(F.col("delay_text").isNotNull())
    terms = rows.select("line", letter_terms(strip_markup("delay_text")).alias("terms"))
    return term_counts(terms)


def term_counts(rows: DataFrame) -> DataFrame:
    """Per line and term of rows (line, terms): how often the term occurs, and in how many rows."""

    def counted(terms: Column, occurrences: int, rows: int) -> Column:
        return F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(occurrences).alias("occurrences"), F.lit(rows).alias("rows")))

    counts = F.concat(counted(F.col("terms"), 1, 0), counted(F.array_distinct("terms"), 0, 1))
    return rows.select("line", F.inline(counts)).groupBy("line", "term").agg(_sum("occurrences", "occurrences"), _sum("rows", "rows"))


# A notice has a cause if one of its words begins with one of the cause's stems.
CAUSE_STEMS = {
    "signal": ["signal"],
    "police": ["nypd", "police"],
    "medical": ["sick", "medical", "ems", "injur"],
    "track": ["track", "rail", "switch"],
    "weather": ["weather", "rain", "snow", "ice", "icy", "flood", "storm"],
    "crowding": ["crowd", "overcrowd"],
}


def cause_classes(terms: Column) -> Column:
    """The causes that a notice's words name, or ``other``."""

    def begins(stems: list[str]) -> Column:
        return F.exists(terms, lambda t: t.rlike(f"^(?:{'|'.join(stems)})"))

    found = F.array_compact(F.array(*[F.when(begins(stems), F.lit(name)) for name, stems in CAUSE_STEMS.items()]))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("other")))


def count_causes(rows: DataFrame) -> DataFrame:
    """Per line, New York month and cause: rows, distinct notices, and the share of the month's notices.

    Expects line, timestamp_unix_mta, delay_text and text_norm. Notices without
    words are left out. Equal notices are counted together before they are
    dealt out by cause, and travel as digests.
    """
    worded = rows.where(F.col("timestamp_unix_mta").isNotNull()).select(
        "line", date_month("timestamp_unix_mta").alias("month"), F.md5("text_norm").alias("notice"), letter_terms(strip_markup("delay_text")).alias("terms")
    )
    worded = worded.where(F.size("terms") > 0).withColumn("causes", cause_classes(F.col("terms")))
    per_notice = worded.groupBy("line", "month", "notice", "causes").agg(_rows())
    # The empty cause stands for all notices of a line and month.
    dealt = per_notice.select("line", "month", "notice", "rows", F.explode(F.array_append("causes", F.lit(""))).alias("cause_class"))
    counts = dealt.groupBy("line", "month", "cause_class").agg(_sum("rows", "rows"), F.count_distinct("notice").alias("notices"))
    every = F.max(F.when(F.col("cause_class") == "", F.col("rows"))).over(Window.partitionBy("line", "month"))
    return counts.withColumn("share", F.col("rows") / every).where("cause_class <> ''")


def notice_cause_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What disrupts each line: delay notices by cause and month."""
    return count_causes(notices(spark, data_dir))


def approx_distinct_delay_texts(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per line, a HyperLogLog++ estimate of distinct normalised delay notices."""
    return notices(spark, data_dir).groupBy("line").agg(
        F.approx_count_distinct("text_norm", rsd).cast("double").alias("approx_distinct")
    )


def approx_top_delay_texts(spark: SparkSession, data_dir: str, k: int = TOP_TEXTS) -> DataFrame:
    """The ``k`` most frequent normalised delay notices with their counts.

    Counts are exact (a partial-aggregated count per text) and the top ``k``
    is a per-partition top-k merged once, so the bound holds at any size.
    """
    counts = notices(spark, data_dir).groupBy("text_norm").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col("text_norm").asc()).limit(k)


def approx_episode_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per line, approximate median, 90th and 99th percentile of disruption episode durations."""
    eps = disruption_episodes(timed_rows(spark, data_dir)).where(F.col("episode_end").isNotNull())
    dur = (F.col("episode_end") - F.col("episode_start")).alias("d")
    q = F.percentile_approx(dur, [0.5, 0.9, 0.99], accuracy)
    agg = eps.groupBy("line").agg(F.count(F.lit(1)).alias("episodes"), q.alias("_q"))
    return agg.select(
        "line", "episodes",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )
