-- Hourly panel: signal, police and sick-passenger counts.
SELECT timestamp_unix_mta - (((timestamp_unix_mta % 3600) + 3600) % 3600) AS bucket_start, count(*) AS rows,
       sum(signal_problem) :: BIGINT AS signal_problems, sum(nypd_related) :: BIGINT AS nypd_related,
       sum(sick_passenger) :: BIGINT AS sick_passengers
FROM enriched GROUP BY 1
