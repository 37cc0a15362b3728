-- Each reading's time floored to a multiple of 120 seconds.
SELECT _id, time, time - (((time % 120) + 120) % 120) AS bucket FROM weather_obs
