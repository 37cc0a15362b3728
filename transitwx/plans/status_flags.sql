-- Delay and service-change flags of each line entry.
SELECT oid, CAST(pos - 1 AS INTEGER) AS position, e.status AS status,
       CASE WHEN e.status = 'DELAYS' THEN 1 ELSE 0 END AS delay,
       CASE WHEN e.status = 'SERVICE CHANGE' THEN 1 ELSE 0 END AS service_change
FROM (SELECT oid, unnest(lines) AS e, generate_subscripts(lines, 1) AS pos FROM status_snapshots)
