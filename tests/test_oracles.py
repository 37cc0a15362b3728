"""Each job against its DuckDB statement over the same tables."""

import os

import pytest

from compare import assert_same
from transitwx.plans import (
    cycle,
    enrichment,
    feed_health,
    ingest,
    line_history,
    messages,
    reports,
    snapshots,
    time_joins,
    weather,
    weather_effects,
)
from transitwx.sql import sql_text, with_relation
from transitwx.streaming import runs

DIRECT = {
    "table_scan": snapshots.table_scan,
    "filter_after": snapshots.filter_after,
    "latest_record": snapshots.latest_record,
    "snapshot_dedup": snapshots.snapshot_dedup,
    "explode_lines": snapshots.explode_lines,
    "delay_text": snapshots.delay_text,
    "status_flags": snapshots.status_flags,
    "keyword_flags": snapshots.keyword_flags,
    "rain_flag": weather.rain_flag,
    "scale_percent": weather.scale_percent,
    "time_bucket": weather.time_bucket,
    "epoch_to_local": weather.epoch_to_local,
    "weather_prepare": weather.weather_prepare,
    "weather_dedup_cached": weather.weather_dedup_cached,
    "weather_hourly_rollup": weather.weather_hourly_rollup,
    "weather_gap_report": weather.weather_gap_report,
    "poll_gap_report": feed_health.poll_gap_report,
    "stuck_feed_detection": feed_health.stuck_feed_detection,
    "duplicate_poll_report": feed_health.duplicate_poll_report,
    "feed_freshness_lag": feed_health.feed_freshness_lag,
    "weather_bucket_join": time_joins.weather_bucket_join,
    "drop_storage_ids": time_joins.drop_storage_ids,
    "weather_asof_join": time_joins.weather_asof_join,
    "weather_nearest_join": time_joins.weather_nearest_join,
    "weather_match_coverage": time_joins.weather_match_coverage,
    "delay_weather_enriched": enrichment.delay_weather_enriched,
    "delay_weather_enriched_asof": enrichment.delay_weather_enriched_asof,
    "late_arrival_report": feed_health.late_arrival_report,
    "flatten_object_id": messages.flatten_object_id,
    "parse_local_time": snapshots.parse_local_time,
    "local_to_epoch": snapshots.local_to_epoch,
    "timestamp_backfill": cycle.timestamp_backfill,
    "point_lookup": weather.point_lookup,
    "weather_json_ingest": ingest.weather_json_ingest,
}

STREAMS = {
    "stream_windowed_disruptions": runs.stream_windowed_disruptions,
    "stream_disruption_episodes": runs.stream_disruption_episodes,
    "stream_rain_delay_counts": runs.stream_rain_delay_counts,
    "stream_source": runs.stream_source,
}

ON_ENRICHED = {
    "disruptions_by_rain": reports.disruptions_by_rain,
    "temperature_vs_disruptions": reports.temperature_vs_disruptions,
    "humidity_and_ozone": reports.humidity_and_ozone,
    "delay_type_distribution": reports.delay_type_distribution,
    "rain_and_signal_problems": reports.rain_and_signal_problems,
    "rain_delay_lift_by_line": reports.rain_delay_lift_by_line,
    "rain_delay_lift_interval": reports.rain_delay_lift_interval,
    "delay_rate_by_hour_of_day": reports.delay_rate_by_hour_of_day,
    "monthly_weather_delay_report": reports.monthly_weather_delay_report,
    "weather_delay_correlation": reports.weather_delay_correlation,
    "delay_text_catalog": reports.delay_text_catalog,
    "delay_cause_terms": reports.delay_cause_terms,
    "approx_top_delay_texts": reports.approx_top_delay_texts,
    "line_status_transitions": line_history.line_status_transitions,
    "status_change_feed": line_history.status_change_feed,
    "line_disruption_episodes": line_history.line_disruption_episodes,
    "daily_line_availability": line_history.daily_line_availability,
    "disrupted_time_by_cause": line_history.disrupted_time_by_cause,
    "rain_effect_adjusted": weather_effects.rain_effect_adjusted,
    "rain_onset_delay_response": weather_effects.rain_onset_delay_response,
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_final_results(spark, name):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_same(STREAMS[name](spark, d), sql_text("transitwx.streaming", name), d)


@pytest.mark.parametrize("scale", SCALES)
def test_observation_merge(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sql = with_relation(sql_text("transitwx.plans", "weather_obs_merge"), "ingested", sql_text("transitwx.plans", "weather_json_ingest"))
    assert_same(ingest.weather_obs_merge(spark, d), sql, d)
