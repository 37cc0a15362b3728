"""Streaming jobs run over a stored topic table until it is drained.

Each function streams the ``raw_messages`` table of a data folder with an
available-now trigger into a fresh folder under the checkpoint root, waits,
and returns what the sink holds. Pointing the same jobs at a broker topic
(``stream_topic``) and a continuous trigger runs them in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.session import work_dir
from transitwx.sources.tables import weather_obs
from transitwx.streaming import jobs, status_board
from transitwx.streaming.sources import stream_table
from transitwx.schemas import STATUS_SNAPSHOT


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "raw_messages")


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw status topic read as a stream from its start, values as UTF-8 text.

    Drains the topic into a file sink and returns what the stream delivered:
    key, value text, and the position of each message.
    """
    out, ckpt = jobs.paths(work_dir(spark, "stream-source"), "source")
    jobs.finish(jobs.run_source(_messages(spark, data_dir), out, ckpt))
    return spark.read.parquet(out).select("key", "value", "topic", "partition", "offset")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One snapshot per feed time from the raw topic, the first message seen for it."""
    out, ckpt = jobs.paths(work_dir(spark, "stream-dedup"), "dedup")
    jobs.finish(jobs.run_dedup(_messages(spark, data_dir), out, ckpt))
    return spark.read.schema(STATUS_SNAPSHOT).parquet(out)


def delay_weather_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming enrichment of the raw topic, weather re-read per batch, written as JSON messages."""
    root = work_dir(spark, "stream-enrich")
    out, ckpt = jobs.paths(root, "enriched")
    q = jobs.run_enrichment(_messages(spark, data_dir), lambda: weather_obs(spark, data_dir), out, ckpt)
    jobs.finish(q)
    return jobs.read_enriched_messages(spark, out)


def stream_static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming line rows joined to every stored reading of their two-minute bucket."""
    out, ckpt = jobs.paths(work_dir(spark, "stream-join"), "joined")
    jobs.finish(jobs.run_static_join(_messages(spark, data_dir), lambda: weather_obs(spark, data_dir), out, ckpt))
    return jobs.read_joined(spark, out)


def stream_windowed_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly tumbling-window counts per line from the raw topic."""
    out, ckpt = jobs.paths(work_dir(spark, "stream-windows"), "windows")
    jobs.finish(jobs.run_windowed_disruptions(_messages(spark, data_dir), out, ckpt))
    return jobs.read_windowed(spark, out)


def stream_disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session windows of each line's disrupted rows from the raw topic."""
    out, ckpt = jobs.paths(work_dir(spark, "stream-sessions"), "sessions")
    jobs.finish(jobs.run_disruption_sessions(_messages(spark, data_dir), out, ckpt))
    return jobs.read_sessions(spark, out)


def stream_rain_delay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running line-row and delay counts split by rain, from the raw topic."""
    out, ckpt = jobs.paths(work_dir(spark, "stream-rain"), "rain")
    jobs.finish(jobs.run_rain_delay_counts(_messages(spark, data_dir), lambda: weather_obs(spark, data_dir), out, ckpt))
    return jobs.read_complete(spark, out).select("raining", F.col("rows").cast("long"), F.col("delays").cast("long"))


def stream_line_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's latest status in the raw topic, its notice, and since when the status has held."""
    root, ckpt = jobs.paths(work_dir(spark, "stream-board"), "board")
    jobs.finish(status_board.run_status_board(_messages(spark, data_dir), root, ckpt))
    return status_board.read_board(spark, root)
