-- Lowest-_id reading per weather time.
SELECT _id, time, summary, precipProbability, precipIntensity, humidity, temperature, ozone, minute_status,
       latitude, longitude, timezone
FROM (SELECT *, row_number() OVER (PARTITION BY time ORDER BY _id) AS rn FROM weather_obs WHERE time IS NOT NULL)
WHERE rn = 1
