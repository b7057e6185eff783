WITH RECURSIVE env AS (
  SELECT page_id, batch_id, page_url, fetched_at, http_status, region_arg, date_from, date_to,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END::JSON AS b FROM api_pages),
c AS (SELECT *,
        CASE WHEN b IS NULL THEN 'invalid_json'
             WHEN NOT list_contains(json_keys(b), 'data') THEN 'missing_data'
             WHEN json_type(b, '$.data') = 'NULL' THEN 'null_data'
             WHEN json_type(b, '$.data') = 'ARRAY' THEN 'ok' ELSE 'bad_data' END AS envelope FROM env),
res AS (
  SELECT batch_id, page_url, page_id, envelope, b,
         CASE WHEN envelope = 'ok' THEN json_array_length(b, '$.data') ELSE 0 END AS records,
         CASE WHEN envelope IN ('ok', 'null_data', 'bad_data') AND json_type(b, '$.links.next') = 'VARCHAR'
              AND json_extract_string(b, '$.links.next') <> '' THEN json_extract_string(b, '$.links.next') END AS next_url
  FROM c WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY batch_id, page_url ORDER BY fetched_at DESC, page_id DESC) = 1),
start AS (SELECT DISTINCT batch_id, page_url FROM api_pages WHERE contains(page_url, 'data-od=')),
walk AS (
  SELECT s.batch_id, 1 AS page_no, s.page_url AS url, r.page_id, r.envelope, r.records, r.next_url
  FROM start s LEFT JOIN res r ON r.batch_id = s.batch_id AND r.page_url = s.page_url
  UNION ALL
  SELECT w.batch_id, w.page_no + 1, w.next_url, r.page_id, r.envelope, r.records, r.next_url
  FROM walk w LEFT JOIN res r ON r.batch_id = w.batch_id AND r.page_url = w.next_url
  WHERE w.page_id IS NOT NULL AND w.envelope NOT IN ('invalid_json', 'missing_data') AND w.next_url IS NOT NULL AND w.page_no < 100000),
status AS (
  SELECT batch_id, CASE WHEN bool_or(page_id IS NULL) THEN 'broken'
                        WHEN bool_or(envelope IN ('invalid_json', 'missing_data')) THEN 'bad_envelope' ELSE 'ok' END AS status,
         count(*) AS pages,
         sum(CASE WHEN page_id IS NOT NULL AND envelope NOT IN ('invalid_json', 'missing_data') THEN records ELSE 0 END) AS records
  FROM walk GROUP BY 1),
good AS (SELECT w.batch_id, w.page_no, r.b FROM walk w JOIN status s USING (batch_id) JOIN res r ON r.page_id = w.page_id
         WHERE s.status = 'ok' AND w.envelope = 'ok'),
recs AS (SELECT batch_id, CAST(page_no AS INTEGER) AS page_no, CAST(i AS INTEGER) AS record_no,
                json_extract(b, '$.data[' || i || ']') AS record, json_extract_string(b, '$.data[' || i || '].id') AS id
         FROM good, range(0, 100000) r(i) WHERE i < json_array_length(b, '$.data')),
offs AS (SELECT batch_id, page_no, sum(json_array_length(b, '$.data')) OVER (PARTITION BY batch_id ORDER BY page_no) - json_array_length(b, '$.data') AS off FROM good),
meta AS (SELECT batch_id, any_value(region_arg) AS region_arg, any_value(strptime(date_from, '%Y%m%d'))::DATE AS window_from,
                any_value(strptime(date_to, '%Y%m%d'))::DATE AS window_to FROM api_pages GROUP BY 1)
SELECT recs.batch_id, region_arg, window_from, window_to, CAST(off + record_no AS INTEGER) AS line_no, record AS line
FROM recs JOIN offs USING (batch_id, page_no) JOIN meta USING (batch_id)
