-- Line rows and delays by rain at the earliest reading of the snapshot's bucket.
WITH msgs AS (
    SELECT DISTINCT key, value FROM raw_messages
),
parsed AS (
    SELECT CASE WHEN json_type(j, '$.timestamp_unix') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.timestamp_unix') AS BIGINT) END AS ts,
           CAST(json_extract(j, '$.lines') AS STRUCT(line VARCHAR, status VARCHAR, raw_text VARCHAR)[]) AS lines
    FROM (SELECT decode(value) AS j FROM msgs) WHERE json_valid(j) AND json_type(j) = 'OBJECT'
),
rows AS (SELECT ts, e.status AS status FROM (SELECT ts, unnest(lines) AS e FROM parsed) WHERE ts IS NOT NULL),
w AS (
    SELECT * FROM (
        SELECT summary, time - (((time % 120) + 120) % 120) AS b,
               row_number() OVER (PARTITION BY time - (((time % 120) + 120) % 120) ORDER BY time, _id) AS rn
        FROM weather_obs WHERE time IS NOT NULL
    ) WHERE rn = 1
)
SELECT CASE WHEN contains(lower(w.summary), 'rain') THEN 1 ELSE 0 END AS raining, count(*) AS rows,
       count(*) FILTER (WHERE r.status = 'DELAYS') AS delays
FROM rows r LEFT JOIN w ON w.b = r.ts - (((r.ts % 120) + 120) % 120)
GROUP BY 1
