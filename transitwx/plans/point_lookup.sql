-- Lookups by time: for null, and for the time of the lowest-_id timed reading.
WITH v AS (SELECT arg_min(time, _id) AS v FROM weather_obs WHERE time IS NOT NULL),
hits AS (
    SELECT CAST(NULL AS BIGINT) AS lookup_value, * EXCLUDE (extra) FROM (
        SELECT * FROM weather_obs WHERE time IS NULL ORDER BY _id LIMIT 1)
    UNION ALL
    SELECT v.v AS lookup_value, w.* EXCLUDE (extra) FROM v, (
        SELECT * FROM weather_obs WHERE time = (SELECT v FROM v) ORDER BY _id LIMIT 1) w
)
SELECT * FROM hits
