-- Every stored snapshot unchanged.
SELECT oid, timestamp, timestamp_unix, lines FROM status_snapshots
