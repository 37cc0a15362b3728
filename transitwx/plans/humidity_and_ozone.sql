-- Hourly panel: mean scaled humidity and mean ozone.
SELECT timestamp_unix_mta - (((timestamp_unix_mta % 3600) + 3600) % 3600) AS bucket_start, count(*) AS rows,
       avg(humidity_scaled) AS avg_humidity_scaled, avg(ozone) AS avg_ozone
FROM enriched GROUP BY 1
