-- Each reading's instant and New York wall-clock time.
SELECT _id, to_timestamp(time) AS instant, timezone('America/New_York', to_timestamp(time)) AS ny_local FROM weather_obs
