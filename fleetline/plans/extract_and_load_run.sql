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
  FROM good, range(0, 10000) r(i) WHERE json_type(b, '$.data') = 'ARRAY' AND i < json_array_length(b, '$.data')),
loaded AS (
  SELECT date_from, date_to FROM scan_slices GROUP BY ALL
  HAVING bool_and(date_from <= date_to AND slice_id NOT IN (SELECT slice_id FROM reached WHERE failed))),
l AS (SELECT r.*, s.date_from, s.date_to, CASE WHEN json_type(record) = 'OBJECT' THEN record END AS j
      FROM records r JOIN scan_slices s USING (slice_id) JOIN loaded USING (date_from, date_to)),
a AS (SELECT *, json_extract(j, '$.attributes') AS att FROM l),
flat AS (
  SELECT date_to, date_from, slice_id, page_no, record_no,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id')
         WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(j, '$.id')::VARCHAR END AS id,
    CASE WHEN json_type(att, '$."marka"') = 'VARCHAR' THEN json_extract_string(att, '$."marka"') WHEN json_type(att, '$."marka"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."marka"')::VARCHAR END AS marka,
    CASE WHEN json_type(att, '$."rodzaj-paliwa"') = 'VARCHAR' THEN json_extract_string(att, '$."rodzaj-paliwa"') WHEN json_type(att, '$."rodzaj-paliwa"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."rodzaj-paliwa"')::VARCHAR END AS rodzaj_paliwa,
    CASE WHEN json_type(att, '$."masa-wlasna"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."masa-wlasna"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."masa-wlasna"') AS INTEGER) END AS masa_wlasna,
    CASE WHEN json_type(att, '$."data-ostatniej-rejestracji-w-kraju"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-ostatniej-rejestracji-w-kraju"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-ostatniej-rejestracji-w-kraju"'), '%Y-%m-%d') AS DATE) END AS data_ostatniej_rejestracji_w_kraju,
    CASE WHEN json_type(att, '$."data-wyrejestrowania-pojazdu"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-wyrejestrowania-pojazdu"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-wyrejestrowania-pojazdu"'), '%Y-%m-%d') AS DATE) END AS data_wyrejestrowania_pojazdu,
    CASE WHEN json_type(att, '$."przyczyna-wyrejestrowania-pojazdu"') = 'VARCHAR' THEN json_extract_string(att, '$."przyczyna-wyrejestrowania-pojazdu"') WHEN json_type(att, '$."przyczyna-wyrejestrowania-pojazdu"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."przyczyna-wyrejestrowania-pojazdu"')::VARCHAR END AS przyczyna_wyrejestrowania_pojazdu,
    CASE WHEN json_type(att, '$."data-wprowadzenia-danych"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-wprowadzenia-danych"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-wprowadzenia-danych"'), '%Y-%m-%d') AS DATE) END AS data_wprowadzenia_danych,
    CASE WHEN json_type(att, '$."wlasciciel-wojewodztwo-kod"') = 'VARCHAR' THEN json_extract_string(att, '$."wlasciciel-wojewodztwo-kod"') WHEN json_type(att, '$."wlasciciel-wojewodztwo-kod"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."wlasciciel-wojewodztwo-kod"')::VARCHAR END AS wlasciciel_wojewodztwo_kod,
    CASE WHEN json_type(att, '$."wojewodztwo-kod"') = 'VARCHAR' THEN json_extract_string(att, '$."wojewodztwo-kod"') WHEN json_type(att, '$."wojewodztwo-kod"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."wojewodztwo-kod"')::VARCHAR END AS wojewodztwo_kod
  FROM a),
latest AS (
  SELECT id, marka, rodzaj_paliwa, masa_wlasna, data_ostatniej_rejestracji_w_kraju, data_wyrejestrowania_pojazdu, przyczyna_wyrejestrowania_pojazdu, data_wprowadzenia_danych, wlasciciel_wojewodztwo_kod, wojewodztwo_kod FROM flat WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_to DESC, date_from DESC, slice_id DESC, page_no DESC, record_no DESC) = 1),
merged AS (
  SELECT id, marka, rodzaj_paliwa, masa_wlasna, data_ostatniej_rejestracji_w_kraju, data_wyrejestrowania_pojazdu, przyczyna_wyrejestrowania_pojazdu, data_wprowadzenia_danych, wlasciciel_wojewodztwo_kod, wojewodztwo_kod FROM vehicle_register r WHERE NOT EXISTS (SELECT 1 FROM latest b WHERE b.id = r.id)
  UNION ALL SELECT id, marka, rodzaj_paliwa, masa_wlasna, data_ostatniej_rejestracji_w_kraju, data_wyrejestrowania_pojazdu, przyczyna_wyrejestrowania_pojazdu, data_wprowadzenia_danych, wlasciciel_wojewodztwo_kod, wojewodztwo_kod FROM latest)
SELECT * FROM merged
