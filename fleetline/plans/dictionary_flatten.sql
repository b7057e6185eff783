WITH d AS (
  SELECT doc_id, dictionary, run_date, doc::JSON AS j FROM dictionary_docs),
h AS (
  SELECT doc_id, dictionary, run_date, json_extract_string(j, '$.data.id') AS id_slownika,
         json_extract_string(j, '$.data.links.self') AS link_do_slownika,
         json_extract(j, '$.data.attributes."dostepne-rekordy-slownika"') AS arr FROM d),
n AS (SELECT *, CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) ELSE 0 END AS len FROM h),
e AS (
  SELECT doc_id, dictionary, run_date, id_slownika, link_do_slownika, CAST(i AS INTEGER) AS pos,
         json_extract(arr, '$[' || i || ']') AS el
  FROM n, range(0, 100000) r(i) WHERE i < len)
SELECT doc_id, dictionary, run_date, id_slownika, link_do_slownika, pos,
       CASE WHEN json_type(el, '$."klucz-slownika"') = 'VARCHAR' THEN json_extract_string(el, '$."klucz-slownika"')
            WHEN json_type(el, '$."klucz-slownika"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(el, '$."klucz-slownika"')::VARCHAR END AS klucz_slownika,
       CASE WHEN json_type(el, '$."wartosc-slownika"') = 'VARCHAR' THEN json_extract_string(el, '$."wartosc-slownika"')
            WHEN json_type(el, '$."wartosc-slownika"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(el, '$."wartosc-slownika"')::VARCHAR END AS wartosc_slownika,
       CASE WHEN json_type(el, '$."liczba-wystapien"') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(el, '$."liczba-wystapien"') AS BIGINT) END AS liczba_wystapien
FROM e
UNION ALL
SELECT doc_id, dictionary, run_date, id_slownika, link_do_slownika, NULL, NULL, NULL, NULL FROM n WHERE len = 0
