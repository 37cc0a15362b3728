-- Rain split over the rows one cycle loads (snapshots past the saved cursor).
SELECT raining, count(*) AS rows, sum(service_change) :: BIGINT AS service_changes, sum(delay) :: BIGINT AS delays,
       sum(service_change) / count(*) AS service_change_rate, sum(delay) / count(*) AS delay_rate,
       count(*) FILTER (WHERE timestamp_unix_weather IS NULL) AS rows_without_weather
FROM enriched GROUP BY raining
