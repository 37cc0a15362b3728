-- Hourly summary of timed readings.
SELECT time - (((time % 3600) + 3600) % 3600) AS hour_start, count(*) AS readings, count(DISTINCT time) AS distinct_times,
       avg(temperature) AS avg_temperature, max(precipProbability) AS max_precip_probability,
       max(CASE WHEN contains(lower(summary), 'rain') THEN 1 ELSE 0 END) AS any_rain
FROM weather_obs WHERE time IS NOT NULL GROUP BY 1
