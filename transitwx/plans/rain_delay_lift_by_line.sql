-- Per line, wet and dry delay rates over rows with weather.
SELECT line, wet_rows, dry_rows, wet_delays, dry_delays,
       CASE WHEN wet_rows <> 0 THEN wet_delays / wet_rows END AS wet_rate,
       CASE WHEN dry_rows <> 0 THEN dry_delays / dry_rows END AS dry_rate,
       CASE WHEN wet_rows <> 0 AND dry_rows <> 0 AND dry_delays <> 0 THEN (wet_delays / wet_rows) / (dry_delays / dry_rows) END AS lift
FROM (
    SELECT line, count(*) FILTER (WHERE raining = 1) AS wet_rows, count(*) FILTER (WHERE raining = 0) AS dry_rows,
           coalesce(sum(delay) FILTER (WHERE raining = 1), 0) :: BIGINT AS wet_delays,
           coalesce(sum(delay) FILTER (WHERE raining = 0), 0) :: BIGINT AS dry_delays
    FROM enriched WHERE timestamp_unix_weather IS NOT NULL GROUP BY line
)
