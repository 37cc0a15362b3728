-- Each deduplicated snapshot with the first reading strictly after its time.
WITH snap AS (
    SELECT oid, timestamp_unix FROM (
        SELECT *, row_number() OVER (PARTITION BY timestamp_unix ORDER BY oid) AS rn FROM status_snapshots) WHERE rn = 1
),
w AS (
    SELECT _id, time FROM (SELECT *, row_number() OVER (PARTITION BY time ORDER BY _id) AS rn FROM weather_obs WHERE time IS NOT NULL)
    WHERE rn = 1
)
SELECT s.oid, s.timestamp_unix, w._id, w.time AS timestamp_unix_weather
FROM snap s ASOF LEFT JOIN w ON w.time > s.timestamp_unix
