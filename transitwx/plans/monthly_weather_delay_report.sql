-- Monthly per-line disruptions, rain exposure and weather coverage.
SELECT line, month, rows, delays, service_changes, raining_rows, matched_rows,
       CASE WHEN raining_rows <> 0 THEN wet_delays / raining_rows END AS wet_delay_rate,
       CASE WHEN dry_rows <> 0 THEN dry_delays / dry_rows END AS dry_delay_rate
FROM (
    SELECT line, strftime(timezone('America/New_York', to_timestamp(timestamp_unix_mta)), '%Y-%m') AS month,
           count(*) AS rows, sum(delay) :: BIGINT AS delays, sum(service_change) :: BIGINT AS service_changes,
           sum(raining) :: BIGINT AS raining_rows, count(timestamp_unix_weather) AS matched_rows,
           coalesce(sum(delay) FILTER (WHERE raining = 1), 0) AS wet_delays,
           coalesce(sum(delay) FILTER (WHERE timestamp_unix_weather IS NOT NULL AND raining = 0), 0) AS dry_delays,
           count(*) FILTER (WHERE timestamp_unix_weather IS NOT NULL AND raining = 0) AS dry_rows
    FROM enriched WHERE timestamp_unix_mta IS NOT NULL GROUP BY 1, 2
)
