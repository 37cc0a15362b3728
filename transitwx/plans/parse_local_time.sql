-- Wall-clock time named by each snapshot's feed time text.
WITH n AS (
    SELECT oid, regexp_extract(trim(regexp_replace(timestamp, '\s+', ' ', 'g')),
           '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])$', ['mo', 'd', 'y', 'h', 'mi', 's', 'ap']) AS p
    FROM status_snapshots
),
v AS (
    SELECT oid, p, CAST(p.h AS INTEGER) AS h12, upper(p.ap) = 'PM' AS pm FROM n WHERE p.mo <> ''
)
SELECT s.oid, v.wall AS local_time
FROM status_snapshots s LEFT JOIN (
    SELECT oid, try_strptime(p.y || '-' || p.mo || '-' || p.d || ' ' ||
                             CAST(CASE WHEN pm AND h12 < 12 THEN h12 + 12 WHEN NOT pm AND h12 = 12 THEN 0 ELSE h12 END AS VARCHAR)
                             || ':' || p.mi || ':' || p.s, '%Y-%m-%d %H:%M:%S') AS wall
    FROM v WHERE h12 BETWEEN 1 AND 12 AND CAST(p.mi AS INTEGER) < 60 AND CAST(p.s AS INTEGER) < 60
) v ON v.oid = s.oid
