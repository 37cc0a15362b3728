-- Per line and New York month, time-weighted observed, disrupted and per-cause seconds.
SELECT line, month, sum(held) :: BIGINT AS observed_seconds,
       sum(CASE WHEN dis THEN held ELSE 0 END) :: BIGINT AS disrupted_seconds,
       sum(CASE WHEN dis AND signal_problem = 1 THEN held ELSE 0 END) :: BIGINT AS signal_seconds,
       sum(CASE WHEN dis AND nypd_related = 1 THEN held ELSE 0 END) :: BIGINT AS nypd_seconds,
       sum(CASE WHEN dis AND sick_passenger = 1 THEN held ELSE 0 END) :: BIGINT AS sick_seconds
FROM (
    SELECT line, signal_problem, nypd_related, sick_passenger,
           coalesce(status IN ('DELAYS', 'SERVICE CHANGE'), false) AS dis,
           strftime(timezone('America/New_York', to_timestamp(timestamp_unix_mta)), '%Y-%m') AS month,
           coalesce(least(lead(timestamp_unix_mta) OVER (PARTITION BY line ORDER BY timestamp_unix_mta) - timestamp_unix_mta, 900), 900) AS held
    FROM enriched WHERE timestamp_unix_mta IS NOT NULL
) GROUP BY line, month
