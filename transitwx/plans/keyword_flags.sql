-- Cause flags of each line entry's delay text.
WITH t AS (
    SELECT oid, CAST(pos - 1 AS INTEGER) AS position,
           CASE WHEN e.status IN ('GOOD SERVICE', 'PLANNED WORK') THEN NULL ELSE trim(e.raw_text, ' ') END AS d
    FROM (SELECT oid, unnest(lines) AS e, generate_subscripts(lines, 1) AS pos FROM status_snapshots)
)
SELECT oid, position,
       CASE WHEN contains(lower(d), 'signal') THEN 1 ELSE 0 END AS signal_problem,
       CASE WHEN contains(lower(d), 'nypd') THEN 1 ELSE 0 END AS nypd_related,
       CASE WHEN contains(lower(d), 'sick') THEN 1 ELSE 0 END AS sick_passenger
FROM t
