WITH RECURSIVE log AS (
  SELECT *, list_sort(list_transform(coalesce(params, []), lambda p: p.name || '=' || p.value)) AS q FROM api_requests),
tries AS (
  SELECT *, row_number() OVER (PARTITION BY url, q ORDER BY attempt, request_id) AS n,
         http_status IS NULL OR http_status IN (429, 500, 502, 503, 504) AS again FROM log),
answer AS (
  SELECT url, q, http_status, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END::JSON AS b
  FROM tries WHERE n <= 6 AND NOT again QUALIFY row_number() OVER (PARTITION BY url, q ORDER BY n) = 1),
page AS (
  SELECT url, q, b, nullif(json_extract_string(b, '$.links.next'), '') AS next_url
  FROM answer WHERE http_status = 200 AND b IS NOT NULL AND list_contains(json_keys(b), 'data')),
walk AS (
  SELECT slice_id, 1 AS page_no, 'https://registry.example.invalid/pojazdy' AS url,
         list_sort(['wojewodztwo=' || region_code, 'data-od=' || strftime(date_from, '%Y%m%d'), 'data-do=' || strftime(date_to, '%Y%m%d'),
                    'pokaz-wszystkie-pola=true', 'tylko-zarejestrowane=false', 'limit=500']) AS q,
         CAST([] AS VARCHAR[]) AS seen, false AS repeated
  FROM scan_slices WHERE date_from <= date_to
  UNION ALL
  SELECT w.slice_id, w.page_no + 1, p.next_url, CAST([] AS VARCHAR[]), list_append(w.seen, p.next_url), list_contains(w.seen, p.next_url)
  FROM walk w JOIN page p ON p.url = w.url AND p.q = w.q WHERE p.next_url IS NOT NULL AND NOT w.repeated),
reached AS (SELECT w.slice_id, w.page_no, w.repeated OR p.url IS NULL AS failed, p.b FROM walk w LEFT JOIN page p ON p.url = w.url AND p.q = w.q),
good AS (SELECT * FROM reached WHERE slice_id NOT IN (SELECT slice_id FROM reached WHERE failed)),
records AS (
  SELECT slice_id, CAST(page_no AS INTEGER) AS page_no, CAST(i AS INTEGER) AS record_no,
         json_extract_string(b, '$.data[' || i || '].id') AS id, json_extract(b, '$.data[' || i || ']') AS record
  FROM good, range(0, 10000) r(i) WHERE json_type(b, '$.data') = 'ARRAY' AND i < json_array_length(b, '$.data'))
SELECT * FROM records
