-- Each deduplicated snapshot with the closest reading; earlier wins a tie, then lowest _id.
WITH snap AS (
    SELECT oid, timestamp_unix FROM (
        SELECT *, row_number() OVER (PARTITION BY timestamp_unix ORDER BY oid) AS rn FROM status_snapshots) WHERE rn = 1
),
w AS (
    SELECT _id, time FROM (SELECT *, row_number() OVER (PARTITION BY time ORDER BY _id) AS rn FROM weather_obs WHERE time IS NOT NULL)
    WHERE rn = 1
),
ahead AS (SELECT s.oid, s.timestamp_unix, w._id, w.time FROM snap s ASOF LEFT JOIN w ON w.time >= s.timestamp_unix),
behind AS (SELECT s.oid, w._id, w.time FROM snap s ASOF LEFT JOIN w ON w.time <= s.timestamp_unix),
pick AS (
    SELECT a.oid, a.timestamp_unix,
           CASE WHEN b.time IS NULL THEN a._id WHEN a.time IS NULL THEN b._id
                WHEN a.timestamp_unix - b.time <= a.time - a.timestamp_unix THEN b._id ELSE a._id END AS _id,
           CASE WHEN b.time IS NULL THEN a.time WHEN a.time IS NULL THEN b.time
                WHEN a.timestamp_unix - b.time <= a.time - a.timestamp_unix THEN b.time ELSE a.time END AS t
    FROM ahead a JOIN behind b ON a.oid = b.oid
)
SELECT oid, timestamp_unix, _id, t AS timestamp_unix_weather, t - timestamp_unix AS gap_seconds FROM pick
