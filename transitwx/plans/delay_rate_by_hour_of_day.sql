-- Per line and New York hour: rows, delays, service changes and delay rate.
SELECT line, CAST(hour(timezone('America/New_York', to_timestamp(timestamp_unix_mta))) AS INTEGER) AS local_hour,
       count(*) AS rows, sum(delay) :: BIGINT AS delays, sum(service_change) :: BIGINT AS service_changes,
       sum(delay) / count(*) AS delay_rate
FROM enriched WHERE timestamp_unix_mta IS NOT NULL GROUP BY 1, 2
