-- Per New York day of landing: lag of feed time behind landing.
WITH l AS (
    SELECT CAST(('0x' || substr(oid, 1, 8)) AS BIGINT) AS landed, timestamp_unix FROM status_snapshots
    WHERE timestamp_unix IS NOT NULL
)
SELECT CAST(timezone('America/New_York', to_timestamp(landed)) AS DATE) AS date, count(*) AS polls,
       avg(landed - timestamp_unix) AS avg_lag, max(landed - timestamp_unix) AS max_lag,
       count(*) FILTER (WHERE landed - timestamp_unix > 600) AS stale_polls
FROM l GROUP BY 1
