-- Hourly panel: rain and signal counts with mean scaled precipitation.
SELECT timestamp_unix_mta - (((timestamp_unix_mta % 3600) + 3600) % 3600) AS bucket_start, count(*) AS rows,
       sum(raining) :: BIGINT AS raining_rows, sum(signal_problem) :: BIGINT AS signal_problems,
       avg(precip_proba_scaled) AS avg_precip_proba_scaled, avg(precip_inten_scaled) AS avg_precip_inten_scaled
FROM enriched GROUP BY 1
