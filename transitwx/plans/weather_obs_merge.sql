-- The observation store plus ingested readings at times it does not hold (lowest path first).
WITH chosen AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY time ORDER BY path, _id) AS rn FROM ingested) WHERE rn = 1
),
fresh AS (
    SELECT * FROM chosen WHERE time NOT IN (SELECT time FROM weather_obs WHERE time IS NOT NULL)
)
SELECT _id, time, summary, precipProbability, precipIntensity, humidity, temperature, ozone, minute_status,
       latitude, longitude, timezone
FROM weather_obs
UNION ALL
SELECT _id, time, summary, precipProbability, precipIntensity, humidity, temperature, ozone, minute_status,
       latitude, longitude, timezone
FROM fresh
