WITH latest AS (
  SELECT dictionary, run_date, doc_id, doc::JSON AS dj FROM dictionary_docs
  QUALIFY row_number() OVER (PARTITION BY dictionary ORDER BY run_date DESC, fetched_at DESC, doc_id DESC) = 1),
h AS (SELECT dictionary, run_date, doc_id, json_extract(dj, '$.data.attributes."dostepne-rekordy-slownika"') AS arr FROM latest),
k AS (SELECT dictionary, count(DISTINCT json_extract_string(json_extract(arr, '$[' || i || ']'), '$."klucz-slownika"')) AS n
      FROM h, range(0, 100000) r(i) WHERE json_type(arr) = 'ARRAY' AND i < json_array_length(arr) GROUP BY 1)
SELECT h.dictionary, run_date, doc_id,
       CASE WHEN json_type(arr) = 'ARRAY' THEN CAST(json_array_length(arr) AS INTEGER) END AS entries,
       CAST(coalesce(k.n, 0) AS INTEGER) AS distinct_keys
FROM h LEFT JOIN k USING (dictionary)
