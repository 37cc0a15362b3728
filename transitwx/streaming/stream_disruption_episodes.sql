-- Sessions of each line's disrupted rows, closed after more than 1800 quiet seconds.
WITH msgs AS (
    SELECT DISTINCT key, value FROM raw_messages
),
parsed AS (
    SELECT CASE WHEN json_type(j, '$.timestamp_unix') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.timestamp_unix') AS BIGINT) END AS ts,
           CAST(json_extract(j, '$.lines') AS STRUCT(line VARCHAR, status VARCHAR, raw_text VARCHAR)[]) AS lines
    FROM (SELECT decode(value) AS j FROM msgs) WHERE json_valid(j) AND json_type(j) = 'OBJECT'
),
rows AS (
    SELECT ts, e.line AS line FROM (SELECT ts, unnest(lines) AS e FROM parsed)
    WHERE ts IS NOT NULL AND e.status IN ('DELAYS', 'SERVICE CHANGE')
),
marked AS (
    SELECT line, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY line ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS starts FROM rows
),
numbered AS (
    SELECT line, ts, sum(starts) OVER (PARTITION BY line ORDER BY ts ROWS UNBOUNDED PRECEDING) AS s FROM marked
)
SELECT line, min(ts) AS session_start, max(ts) + 1800 AS session_end, count(*) AS rows FROM numbered GROUP BY line, s
