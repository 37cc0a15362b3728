-- Per line, delay rates in the hour before and the hour after rain begins.
WITH r AS (
    SELECT time, contains(lower(summary), 'rain') AS raining
    FROM (SELECT *, row_number() OVER (PARTITION BY time ORDER BY _id) AS rn FROM weather_obs WHERE time IS NOT NULL)
    WHERE rn = 1
),
onsets AS (
    SELECT time AS onset FROM (SELECT time, raining, lag(CASE WHEN NOT raining THEN time END) OVER (ORDER BY time) AS dry FROM r)
    WHERE raining AND time - dry <= 3600
),
rows AS (SELECT line, timestamp_unix_mta AS t, delay FROM enriched WHERE timestamp_unix_mta IS NOT NULL),
back AS (SELECT rows.*, o.onset AS last_onset FROM rows ASOF LEFT JOIN onsets o ON o.onset <= rows.t),
fwd AS (SELECT back.*, o.onset AS next_onset FROM back ASOF LEFT JOIN onsets o ON o.onset > back.t),
flags AS (
    SELECT line, delay, coalesce(t - last_onset < 3600, false) AS after, coalesce(next_onset - t <= 3600, false) AS before FROM fwd
),
agg AS (
    SELECT line, count(*) FILTER (WHERE before) AS before_rows, coalesce(sum(delay) FILTER (WHERE before), 0) :: BIGINT AS before_delays,
           count(*) FILTER (WHERE after) AS after_rows, coalesce(sum(delay) FILTER (WHERE after), 0) :: BIGINT AS after_delays
    FROM flags GROUP BY line
)
SELECT *, CASE WHEN before_rows > 0 THEN before_delays / before_rows END AS before_rate,
       CASE WHEN after_rows > 0 THEN after_delays / after_rows END AS after_rate,
       CASE WHEN after_rows > 0 THEN after_delays / after_rows END - CASE WHEN before_rows > 0 THEN before_delays / before_rows END AS change
FROM agg
