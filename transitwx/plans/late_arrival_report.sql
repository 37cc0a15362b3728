-- Messages trailing the greatest earlier feed time of their partition by more than six hours.
WITH parsed AS (
    SELECT topic, "partition", "offset",
           CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' AND json_type(j, '$.timestamp_unix') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(j, '$.timestamp_unix') AS BIGINT) END AS ts
    FROM (SELECT topic, "partition", "offset", decode(value) AS j FROM raw_messages)
),
m AS (
    SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM parsed
)
SELECT "partition", "offset", ts AS timestamp_unix, m - ts AS lag_seconds FROM m WHERE ts IS NOT NULL AND m - ts > 21600
