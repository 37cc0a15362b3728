-- Snapshots newer than the greatest saved extract cursor (all of them without cursors).
SELECT * FROM status_snapshots
WHERE (SELECT max(last_timestamp_unix) FROM extract_cursor) IS NULL
   OR timestamp_unix > (SELECT max(last_timestamp_unix) FROM extract_cursor)
