-- Record id of each JSON-object message: _id.$oid when present, else oid.
SELECT "partition", "offset",
       coalesce(json_extract_string(j, '$._id."$oid"'), json_extract_string(j, '$.oid')) AS oid
FROM (SELECT "partition", "offset", decode(value) AS j FROM raw_messages)
WHERE json_valid(j) AND json_type(j) = 'OBJECT'
