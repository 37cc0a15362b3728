"""Spark jobs for subway service disruptions and weather.

Landed status XML, forecast JSON and realtime protobuf feeds become typed
tables; snapshots are deduplicated and flattened, matched to weather by time
bucket or as-of time, flagged for delays and their causes, loaded into
duplicate-free tables, and aggregated to show whether weather goes with
delays. The same transformations run in batch and in Structured Streaming.
"""
