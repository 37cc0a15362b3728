-- Enriched line rows: lowest-oid snapshot per feed time, first entry per line
-- name, earliest reading of the same 120-second bucket, flags from the text.
WITH snap AS (
    SELECT timestamp, timestamp_unix, lines
    FROM (SELECT *, row_number() OVER (PARTITION BY timestamp_unix ORDER BY oid) AS rn FROM status_snapshots)
    WHERE rn = 1
),
entries AS (
    SELECT timestamp, timestamp_unix, pos, e.line AS line, e.status AS status, e.raw_text AS raw_text
    FROM (SELECT timestamp, timestamp_unix, unnest(lines) AS e, generate_subscripts(lines, 1) AS pos FROM snap)
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY timestamp_unix, line ORDER BY pos) AS rn FROM entries
    ) WHERE rn = 1
),
weather AS (
    SELECT * FROM (
        SELECT *, time - (((time % 120) + 120) % 120) AS bucket,
               row_number() OVER (PARTITION BY time - (((time % 120) + 120) % 120) ORDER BY time, _id) AS rn
        FROM weather_obs WHERE time IS NOT NULL
    ) WHERE rn = 1
),
joined AS (
    SELECT f.timestamp_unix - (((f.timestamp_unix % 120) + 120) % 120) AS rounded_timestamp,
           f.timestamp, f.timestamp_unix AS timestamp_unix_mta, f.line, f.status, f.raw_text,
           w.time AS timestamp_unix_weather, w.summary, w.precipProbability, w.precipIntensity, w.humidity,
           w.temperature, w.ozone, w.minute_status, w.latitude, w.longitude, w.timezone,
           CASE WHEN f.status IN ('GOOD SERVICE', 'PLANNED WORK') THEN NULL ELSE trim(f.raw_text, ' ') END AS delay_text
    FROM firsts f
    LEFT JOIN weather w ON w.bucket = f.timestamp_unix - (((f.timestamp_unix % 120) + 120) % 120)
)
SELECT rounded_timestamp, timestamp, timestamp_unix_mta, line, status, timestamp_unix_weather, summary,
       precipProbability, precipIntensity, humidity, temperature, ozone, minute_status, latitude, longitude,
       timezone, delay_text,
       CASE WHEN status = 'DELAYS' THEN 1 ELSE 0 END AS delay,
       CASE WHEN status = 'SERVICE CHANGE' THEN 1 ELSE 0 END AS service_change,
       CASE WHEN contains(lower(summary), 'rain') THEN 1 ELSE 0 END AS raining,
       precipProbability * 100.0 AS precip_proba_scaled,
       precipIntensity * 100.0 AS precip_inten_scaled,
       humidity * 100.0 AS humidity_scaled,
       CASE WHEN contains(lower(delay_text), 'signal') THEN 1 ELSE 0 END AS signal_problem,
       CASE WHEN contains(lower(delay_text), 'nypd') THEN 1 ELSE 0 END AS nypd_related,
       CASE WHEN contains(lower(delay_text), 'sick') THEN 1 ELSE 0 END AS sick_passenger
FROM joined
