-- Hourly panel: mean temperature, service changes and delays.
SELECT timestamp_unix_mta - (((timestamp_unix_mta % 3600) + 3600) % 3600) AS bucket_start, count(*) AS rows,
       avg(temperature) AS avg_temperature, sum(service_change) :: BIGINT AS service_changes, sum(delay) :: BIGINT AS delays
FROM enriched GROUP BY 1
