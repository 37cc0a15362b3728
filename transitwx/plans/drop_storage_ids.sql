-- The bucket-joined rows without storage ids.
WITH snap AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY timestamp_unix ORDER BY oid) AS rn FROM status_snapshots) WHERE rn = 1
),
rows AS (
    SELECT timestamp_unix - (((timestamp_unix % 120) + 120) % 120) AS rounded_timestamp, timestamp,
           timestamp_unix AS timestamp_unix_mta, oid, e.line AS line, e.status AS status, e.raw_text AS raw_text
    FROM (SELECT *, unnest(lines) AS e FROM snap)
)
SELECT r.rounded_timestamp, r.timestamp, r.timestamp_unix_mta, r.line, r.status, r.raw_text,
       w.time AS timestamp_unix_weather, w.summary, w.precipProbability, w.precipIntensity, w.humidity, w.temperature,
       w.ozone, w.minute_status, w.latitude, w.longitude, w.timezone
FROM rows r LEFT JOIN weather_obs w ON w.time - (((w.time % 120) + 120) % 120) = r.rounded_timestamp
