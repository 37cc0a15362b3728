-- Feed times held by two or more snapshots, with distinct line lists.
SELECT timestamp_unix, sum(n) :: BIGINT AS polls, count(*) AS variants, min(lowest) AS lowest_oid
FROM (SELECT timestamp_unix, lines, count(*) AS n, min(oid) AS lowest FROM status_snapshots GROUP BY timestamp_unix, lines)
GROUP BY timestamp_unix HAVING sum(n) >= 2
