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
runs AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2026-09-01', DATE '2026-12-01', INTERVAL 1 DAY) t(d)),
slices AS (SELECT run_date, region_code, CAST(run_date - INTERVAL 10 DAY AS DATE) AS window_from, CAST(run_date - INTERVAL 7 DAY AS DATE) AS window_to FROM runs, codes),
files AS (SELECT run_date, region_arg, batch_id, count(*) AS n,
                 bool_and(window_from = CAST(run_date - INTERVAL 10 DAY AS DATE) AND window_to = CAST(run_date - INTERVAL 7 DAY AS DATE)) AS ok
          FROM vehicle_lines WHERE pipeline = 'current' GROUP BY 1, 2, 3),
done AS (SELECT DISTINCT batch_id FROM ingest_log WHERE status = 'done')
SELECT s.run_date, s.region_code, s.window_from, s.window_to, count(f.batch_id) AS files, coalesce(sum(f.n), 0)::BIGINT AS lines,
       count(done.batch_id) AS loaded, coalesce(bool_and(f.ok), true) AS window_ok
FROM slices s LEFT JOIN files f ON f.run_date = s.run_date AND f.region_arg = s.region_code
LEFT JOIN done ON done.batch_id = f.batch_id
GROUP BY 1, 2, 3, 4
