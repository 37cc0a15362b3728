-- Delay text of each line entry.
SELECT oid, CAST(pos - 1 AS INTEGER) AS position, e.status AS status,
       CASE WHEN e.status IN ('GOOD SERVICE', 'PLANNED WORK') THEN NULL ELSE trim(e.raw_text, ' ') END AS delay_text
FROM (SELECT oid, unnest(lines) AS e, generate_subscripts(lines, 1) AS pos FROM status_snapshots)
