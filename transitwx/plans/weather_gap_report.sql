-- Gaps over an hour between consecutive distinct reading times.
SELECT a AS gap_start, b AS gap_end, b - a AS gap_seconds FROM (
    SELECT time AS a, lead(time) OVER (ORDER BY time) AS b FROM (SELECT DISTINCT time FROM weather_obs WHERE time IS NOT NULL)
) WHERE b - a > 3600
