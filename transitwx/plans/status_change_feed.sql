-- Rows whose status or delay text differs from the line's previous row.
SELECT line, timestamp_unix_mta, status, delay_text, prev_status AS previous_status
FROM (
    SELECT line, timestamp_unix_mta, status, delay_text, lag(status) OVER w AS prev_status,
           lag(delay_text) OVER w AS prev_text, row_number() OVER w AS rn
    FROM enriched WHERE timestamp_unix_mta IS NOT NULL
    WINDOW w AS (PARTITION BY line ORDER BY timestamp_unix_mta)
) WHERE rn = 1 OR prev_status IS DISTINCT FROM status OR prev_text IS DISTINCT FROM delay_text
