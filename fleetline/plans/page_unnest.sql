WITH p AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END::JSON AS b FROM api_pages),
c AS (SELECT *,
        CASE WHEN b IS NULL THEN 'invalid_json'
             WHEN NOT list_contains(json_keys(b), 'data') THEN 'missing_data'
             WHEN json_type(b, '$.data') = 'NULL' THEN 'null_data'
             WHEN json_type(b, '$.data') = 'ARRAY' THEN 'ok' ELSE 'bad_data' END AS envelope FROM p)
SELECT page_id, batch_id, CAST(i AS INTEGER) AS pos, json_extract(b, '$.data[' || i || ']') AS record,
       json_extract_string(b, '$.data[' || i || '].id') AS id
FROM c, range(0, 100000) r(i) WHERE envelope = 'ok' AND i < json_array_length(b, '$.data')
