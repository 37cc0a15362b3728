-- Hourly counts per line over distinct parsed messages (whole stream).
WITH msgs AS (
    SELECT DISTINCT key, value FROM raw_messages
),
parsed AS (
    SELECT CASE WHEN json_type(j, '$.timestamp_unix') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.timestamp_unix') AS BIGINT) END AS ts,
           CAST(json_extract(j, '$.lines') AS STRUCT(line VARCHAR, status VARCHAR, raw_text VARCHAR)[]) AS lines
    FROM (SELECT decode(value) AS j FROM msgs) WHERE json_valid(j) AND json_type(j) = 'OBJECT'
),
rows AS (SELECT ts, e.line AS line, e.status AS status FROM (SELECT ts, unnest(lines) AS e FROM parsed) WHERE ts IS NOT NULL)
SELECT line, ts - (((ts % 3600) + 3600) % 3600) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE status = 'DELAYS') AS delays, count(*) FILTER (WHERE status = 'SERVICE CHANGE') AS service_changes
FROM rows GROUP BY 1, 2
