-- Gaps over 900 seconds between consecutive distinct feed times.
SELECT a AS gap_start, b AS gap_end, b - a AS gap_seconds FROM (
    SELECT t AS a, lead(t) OVER (ORDER BY t) AS b
    FROM (SELECT DISTINCT timestamp_unix AS t FROM status_snapshots WHERE timestamp_unix IS NOT NULL)
) WHERE b - a > 900
