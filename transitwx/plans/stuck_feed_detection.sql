-- Feed times whose polls landed over more than an hour.
SELECT timestamp_unix, count(*) AS polls, min(l) AS first_landed, max(l) AS last_landed, max(l) - min(l) AS stuck_seconds
FROM (SELECT timestamp_unix, CAST(('0x' || substr(oid, 1, 8)) AS BIGINT) AS l FROM status_snapshots WHERE timestamp_unix IS NOT NULL)
GROUP BY timestamp_unix HAVING max(l) - min(l) > 3600
