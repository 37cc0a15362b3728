-- Per line, wet minus dry delay rate with a 95% normal-approximation interval.
SELECT line, n1, n0, p1 - p0 AS diff,
       p1 - p0 - 1.96 * sqrt(p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0) AS low,
       p1 - p0 + 1.96 * sqrt(p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0) AS high
FROM (
    SELECT line, count(*) FILTER (WHERE raining = 1) AS n1, count(*) FILTER (WHERE raining = 0) AS n0,
           coalesce(sum(delay) FILTER (WHERE raining = 1), 0) / count(*) FILTER (WHERE raining = 1) AS p1,
           coalesce(sum(delay) FILTER (WHERE raining = 0), 0) / count(*) FILTER (WHERE raining = 0) AS p0
    FROM enriched WHERE timestamp_unix_weather IS NOT NULL GROUP BY line
    HAVING count(*) FILTER (WHERE raining = 1) > 0 AND count(*) FILTER (WHERE raining = 0) > 0
)
