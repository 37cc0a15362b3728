-- One row per line entry of every snapshot with its 0-based position.
SELECT oid, timestamp, timestamp_unix, CAST(pos - 1 AS INTEGER) AS position, e.line AS line, e.status AS status, e.raw_text AS raw_text
FROM (SELECT oid, timestamp, timestamp_unix, unnest(lines) AS e, generate_subscripts(lines, 1) AS pos FROM status_snapshots)
