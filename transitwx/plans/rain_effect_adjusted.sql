-- Wet and dry delay rates per line, weighted over strata of month, hour and kind of day.
WITH timed AS (
  SELECT line, delay, raining, to_timestamp(timestamp_unix_mta) AT TIME ZONE 'America/New_York' AS t
  FROM enriched WHERE timestamp_unix_weather IS NOT NULL
), strata AS (
  SELECT line, count(*) FILTER (raining = 1) AS w, count(*) FILTER (raining = 0) AS d,
    avg(delay) FILTER (raining = 1) AS wet, avg(delay) FILTER (raining = 0) AS dry
  FROM timed GROUP BY line, strftime(t, '%Y-%m'), hour(t), isodow(t) >= 6
), sums AS (
  SELECT line, count(*) AS strata, sum(w)::BIGINT AS wet_rows, sum(d)::BIGINT AS dry_rows,
    sum(wet * w * d / (w + d)) / sum(w * d / (w + d)) AS adjusted_wet_rate,
    sum(dry * w * d / (w + d)) / sum(w * d / (w + d)) AS adjusted_dry_rate
  FROM strata WHERE w > 0 AND d > 0 GROUP BY line
)
SELECT *, adjusted_wet_rate / nullif(adjusted_dry_rate, 0) AS adjusted_ratio FROM sums
