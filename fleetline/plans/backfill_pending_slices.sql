WITH latest_docs AS (
  SELECT dictionary, doc::JSON AS dj FROM dictionary_docs
  QUALIFY row_number() OVER (PARTITION BY dictionary ORDER BY run_date DESC, fetched_at DESC, doc_id DESC) = 1),
h AS (SELECT json_extract_string(dj, '$.data.id') AS id_slownika, json_extract_string(dj, '$.data.links.self') AS link_do_slownika,
             json_extract(dj, '$.data.attributes."dostepne-rekordy-slownika"') AS arr FROM latest_docs),
n AS (SELECT *, CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) ELSE 0 END AS len FROM h),
e AS (SELECT id_slownika, link_do_slownika, i AS pos, json_extract(arr, '$[' || i || ']') AS el FROM n, range(0, 100000) r(i) WHERE i < len
      UNION ALL SELECT id_slownika, link_do_slownika, NULL, NULL FROM n WHERE len = 0),
f AS (SELECT id_slownika, link_do_slownika, pos,
             CASE WHEN json_type(el, '$."klucz-slownika"') = 'VARCHAR' THEN json_extract_string(el, '$."klucz-slownika"')
                  WHEN json_type(el, '$."klucz-slownika"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(el, '$."klucz-slownika"')::VARCHAR END AS klucz_slownika,
             CASE WHEN json_type(el, '$."wartosc-slownika"') = 'VARCHAR' THEN json_extract_string(el, '$."wartosc-slownika"')
                  WHEN json_type(el, '$."wartosc-slownika"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(el, '$."wartosc-slownika"')::VARCHAR END AS wartosc_slownika,
             CASE WHEN json_type(el, '$."liczba-wystapien"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$."liczba-wystapien"') AS BIGINT) END AS liczba_wystapien
      FROM e),
refreshed AS (
  SELECT id_slownika, link_do_slownika, klucz_slownika, wartosc_slownika, liczba_wystapien FROM f
  QUALIFY row_number() OVER (PARTITION BY id_slownika, klucz_slownika ORDER BY pos NULLS FIRST) = 1),
codes AS (SELECT DISTINCT klucz_slownika AS region_code FROM refreshed WHERE id_slownika = 'wojewodztwa' AND klucz_slownika IS NOT NULL),
slices AS (SELECT CAST(y AS INTEGER) AS year, region_code FROM codes, range(1935, 2026) t(y)),
pending AS (SELECT * FROM slices s WHERE NOT EXISTS (SELECT 1 FROM backfill_done d WHERE d.year = s.year AND d.region_code = s.region_code)),
landed AS (SELECT year(window_from) AS year, region_arg AS region_code, count(*) AS n FROM vehicle_lines WHERE pipeline = 'history' GROUP BY 1, 2)
SELECT p.year, p.region_code, make_date(p.year, 1, 1) AS window_from, make_date(p.year, 12, 31) AS window_to, coalesce(n, 0) AS landed_lines
FROM pending p LEFT JOIN landed l ON l.year = p.year AND l.region_code = p.region_code
