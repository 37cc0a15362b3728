-- Accepted forecast documents as flat observations, one per distinct (path, body).
WITH docs AS (
    SELECT path, body, min(landed_at) AS landed_at FROM weather_json GROUP BY path, body
),
checked AS (
    SELECT *, json_valid(body) AND json_type(body) = 'OBJECT' AS obj FROM docs
),
accepted AS (
    SELECT * FROM checked
    WHERE obj AND json_type(body, '$.currently') = 'OBJECT' AND json_type(body, '$.currently.time') IN ('BIGINT', 'UBIGINT')
)
SELECT path,
       lpad(lower(hex(CAST(floor(epoch(landed_at)) AS BIGINT))), 8, '0') || substr(sha256(path || chr(0) || body), 1, 32) AS _id,
       CAST(json_extract(body, '$.currently.time') AS BIGINT) AS time,
       CASE WHEN json_type(body, '$.currently.summary') = 'VARCHAR' THEN json_extract_string(body, '$.currently.summary') END AS summary,
       CASE WHEN json_type(body, '$.currently.precipProbability') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(body, '$.currently.precipProbability') AS DOUBLE) END AS precipProbability,
       CASE WHEN json_type(body, '$.currently.precipIntensity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(body, '$.currently.precipIntensity') AS DOUBLE) END AS precipIntensity,
       CASE WHEN json_type(body, '$.currently.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(body, '$.currently.humidity') AS DOUBLE) END AS humidity,
       CASE WHEN json_type(body, '$.currently.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(body, '$.currently.temperature') AS DOUBLE) END AS temperature,
       CASE WHEN json_type(body, '$.currently.ozone') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(body, '$.currently.ozone') AS DOUBLE) END AS ozone,
       CASE WHEN json_type(body, '$.minutely.summary') = 'VARCHAR' THEN json_extract_string(body, '$.minutely.summary') END AS minute_status,
       CASE WHEN json_type(body, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(body, '$.latitude') AS DOUBLE) END AS latitude,
       CASE WHEN json_type(body, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(body, '$.longitude') AS DOUBLE) END AS longitude,
       CASE WHEN json_type(body, '$.timezone') = 'VARCHAR' THEN json_extract_string(body, '$.timezone') END AS timezone,
       map_from_entries(list_transform(
           list_filter(json_keys(body, '$.currently'), lambda k: k NOT IN ('time', 'summary', 'precipProbability', 'precipIntensity',
               'humidity', 'temperature', 'ozone', 'minute_status', 'latitude', 'longitude', 'timezone')),
           lambda k: struct_pack(k := k, v := json_extract_string(body, '$.currently."' || k || '"')))) AS extra
FROM accepted
