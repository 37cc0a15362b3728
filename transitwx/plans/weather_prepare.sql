-- Readings with time renamed and the 120-second bucket added.
SELECT _id, time - (((time % 120) + 120) % 120) AS rounded_timestamp, time AS timestamp_unix_weather, summary,
       precipProbability, precipIntensity, humidity, temperature, ozone, minute_status, latitude, longitude,
       timezone, extra
FROM weather_obs
