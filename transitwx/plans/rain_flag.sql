-- Rain flag of each reading.
SELECT _id, summary, CASE WHEN contains(lower(summary), 'rain') THEN 1 ELSE 0 END AS raining FROM weather_obs
