-- Per line, counts of status changes between consecutive snapshot times.
SELECT line, prev AS from_status, status AS to_status, count(*) AS transitions
FROM (
    SELECT line, status, lag(status) OVER w AS prev, row_number() OVER w AS rn
    FROM enriched WHERE timestamp_unix_mta IS NOT NULL
    WINDOW w AS (PARTITION BY line ORDER BY timestamp_unix_mta)
) WHERE rn > 1 AND prev IS DISTINCT FROM status GROUP BY 1, 2, 3
