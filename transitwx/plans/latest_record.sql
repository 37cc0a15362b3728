-- The snapshot with the greatest feed time, lowest oid on a tie.
SELECT oid, timestamp, timestamp_unix, lines FROM status_snapshots
WHERE timestamp_unix IS NOT NULL ORDER BY timestamp_unix DESC, oid LIMIT 1
