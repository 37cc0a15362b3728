-- Epoch seconds of each snapshot's feed time read as New York time; null when skipped or repeated.
WITH n AS (
    SELECT oid, regexp_extract(trim(regexp_replace(timestamp, '\s+', ' ', 'g')),
           '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])$', ['mo', 'd', 'y', 'h', 'mi', 's', 'ap']) AS p
    FROM status_snapshots
),
v AS (SELECT oid, p, CAST(p.h AS INTEGER) AS h12, upper(p.ap) = 'PM' AS pm FROM n WHERE p.mo <> ''),
w AS (
    SELECT oid, try_strptime(p.y || '-' || p.mo || '-' || p.d || ' ' ||
                             CAST(CASE WHEN pm AND h12 < 12 THEN h12 + 12 WHEN NOT pm AND h12 = 12 THEN 0 ELSE h12 END AS VARCHAR)
                             || ':' || p.mi || ':' || p.s, '%Y-%m-%d %H:%M:%S') AS wall
    FROM v WHERE h12 BETWEEN 1 AND 12 AND CAST(p.mi AS INTEGER) < 60 AND CAST(p.s AS INTEGER) < 60
),
c AS (
    SELECT oid, wall, epoch(wall) AS naive FROM w WHERE wall IS NOT NULL
),
k AS (
    SELECT oid, list_filter([naive + 14400, naive + 18000],
                            lambda x: CAST(timezone('America/New_York', to_timestamp(x)) AS TIMESTAMP) = wall) AS hits
    FROM c
)
SELECT s.oid, CASE WHEN len(k.hits) = 1 THEN CAST(k.hits[1] AS BIGINT) END AS epoch
FROM status_snapshots s LEFT JOIN k ON k.oid = s.oid
