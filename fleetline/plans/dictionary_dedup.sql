WITH d AS (
  SELECT doc_id, doc::JSON AS j FROM dictionary_docs),
h AS (
  SELECT doc_id, json_extract_string(j, '$.data.id') AS id_slownika,
         json_extract(j, '$.data.attributes."dostepne-rekordy-slownika"') AS arr FROM d),
n AS (SELECT *, CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) ELSE 0 END AS len FROM h),
e AS (
  SELECT doc_id, id_slownika, CAST(i AS INTEGER) AS pos, json_extract(arr, '$[' || i || ']') AS el
  FROM n, range(0, 100000) r(i) WHERE i < len),
f AS (
  SELECT doc_id, id_slownika, pos,
         json_extract_string(el, '$."klucz-slownika"') AS klucz_slownika,
         json_extract_string(el, '$."wartosc-slownika"') AS wartosc_slownika,
         CASE WHEN json_type(el, '$."liczba-wystapien"') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(el, '$."liczba-wystapien"') AS BIGINT) END AS liczba_wystapien
  FROM e
  UNION ALL
  SELECT doc_id, id_slownika, NULL, NULL, NULL, NULL FROM n WHERE len = 0)
SELECT doc_id, id_slownika, klucz_slownika, wartosc_slownika, liczba_wystapien, pos
FROM f QUALIFY row_number() OVER (PARTITION BY doc_id, klucz_slownika ORDER BY pos NULLS FIRST) = 1
