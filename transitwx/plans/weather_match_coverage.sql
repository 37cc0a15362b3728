-- Per New York day: line rows, rows with weather in their bucket, rows of the bucket join.
WITH snap AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY timestamp_unix ORDER BY oid) AS rn FROM status_snapshots) WHERE rn = 1
),
rows AS (
    SELECT timestamp_unix - (((timestamp_unix % 120) + 120) % 120) AS b, timestamp_unix
    FROM (SELECT *, unnest(lines) AS e FROM snap) WHERE timestamp_unix IS NOT NULL
),
w AS (SELECT time - (((time % 120) + 120) % 120) AS b, count(*) AS n FROM weather_obs WHERE time IS NOT NULL GROUP BY 1),
j AS (SELECT CAST(timezone('America/New_York', to_timestamp(r.timestamp_unix)) AS DATE) AS date, w.n FROM rows r LEFT JOIN w ON w.b = r.b)
SELECT date, count(*) AS line_rows, count(n) AS matched_rows, sum(coalesce(n, 1)) :: BIGINT AS joined_rows,
       count(n) / count(*) AS match_rate, sum(coalesce(n, 1)) / count(*) AS fanout
FROM j GROUP BY date
