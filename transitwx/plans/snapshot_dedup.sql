-- Lowest-oid snapshot per feed time, null time as one value.
SELECT oid, timestamp, timestamp_unix, lines FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp_unix ORDER BY oid) AS rn FROM status_snapshots
) WHERE rn = 1
