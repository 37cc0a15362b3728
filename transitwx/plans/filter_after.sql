-- Snapshots strictly after 2019-01-01 00:00:00 UTC.
SELECT oid, timestamp, timestamp_unix, lines FROM status_snapshots WHERE timestamp_unix > 1546300800
