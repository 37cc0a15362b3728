-- Snapshots found and sent by one cycle, and the distinct (line, time) pairs it loads.
WITH sel AS (
    SELECT * FROM status_snapshots
    WHERE (SELECT max(last_timestamp_unix) FROM extract_cursor) IS NULL
       OR timestamp_unix > (SELECT max(last_timestamp_unix) FROM extract_cursor)
),
snap AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY timestamp_unix ORDER BY oid) AS rn FROM sel) WHERE rn = 1
),
pairs AS (SELECT DISTINCT timestamp_unix, e.line FROM (SELECT timestamp_unix, unnest(lines) AS e FROM snap))
SELECT (SELECT count(*) FROM sel) AS rows_found, (SELECT count(*) FROM sel) AS rows_sent, (SELECT count(*) FROM pairs) AS rows_loaded
