-- Per line and New York day, the time-weighted share with good service.
SELECT line, date, sum(held) :: BIGINT AS observed_seconds,
       sum(CASE WHEN status = 'GOOD SERVICE' THEN held ELSE 0 END) :: BIGINT AS good_seconds,
       sum(CASE WHEN status = 'GOOD SERVICE' THEN held ELSE 0 END) / sum(held) AS availability
FROM (
    SELECT line, status, CAST(timezone('America/New_York', to_timestamp(timestamp_unix_mta)) AS DATE) AS date,
           coalesce(least(lead(timestamp_unix_mta) OVER (PARTITION BY line ORDER BY timestamp_unix_mta) - timestamp_unix_mta, 900), 900) AS held
    FROM enriched WHERE timestamp_unix_mta IS NOT NULL
) GROUP BY line, date
