-- Maximal runs of disrupted rows per line, with end, length and causes.
SELECT line, min(timestamp_unix_mta) AS episode_start, (array_agg(nxt ORDER BY timestamp_unix_mta DESC))[1] AS episode_end,
       count(*) AS snapshots, sum(delay) :: BIGINT AS delay_snapshots,
       max(signal_problem) AS signal, max(nypd_related) AS nypd, max(sick_passenger) AS sick
FROM (
    SELECT *, sum(CASE WHEN dis AND NOT coalesce(prev_dis, false) THEN 1 ELSE 0 END) OVER
              (PARTITION BY line ORDER BY timestamp_unix_mta ROWS UNBOUNDED PRECEDING) AS run
    FROM (
        SELECT *, coalesce(status IN ('DELAYS', 'SERVICE CHANGE'), false) AS dis,
               lag(coalesce(status IN ('DELAYS', 'SERVICE CHANGE'), false)) OVER w AS prev_dis,
               lead(timestamp_unix_mta) OVER w AS nxt
        FROM enriched WHERE timestamp_unix_mta IS NOT NULL
        WINDOW w AS (PARTITION BY line ORDER BY timestamp_unix_mta)
    )
) WHERE dis GROUP BY line, run
