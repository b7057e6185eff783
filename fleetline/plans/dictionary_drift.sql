WITH snaps AS (
  SELECT dictionary, run_date, doc::JSON AS dj FROM dictionary_docs
  QUALIFY row_number() OVER (PARTITION BY dictionary, run_date ORDER BY fetched_at DESC, doc_id DESC) = 1),
h AS (SELECT dictionary, run_date, json_extract(dj, '$.data.attributes."dostepne-rekordy-slownika"') AS arr FROM snaps),
e AS (SELECT dictionary, run_date, i AS pos, json_extract(arr, '$[' || i || ']') AS el
      FROM h, range(0, 100000) r(i) WHERE json_type(arr) = 'ARRAY' AND i < json_array_length(arr)),
f AS (SELECT dictionary, run_date, pos, json_extract_string(el, '$."klucz-slownika"') AS k, json_extract_string(el, '$."wartosc-slownika"') AS v FROM e),
g AS (SELECT * FROM f WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY dictionary, run_date, k ORDER BY pos) = 1),
pairs AS (SELECT dictionary, run_date, lag(run_date) OVER (PARTITION BY dictionary ORDER BY run_date) AS prev_run_date FROM snaps),
p AS (SELECT * FROM pairs WHERE prev_run_date IS NOT NULL),
nw AS (SELECT p.dictionary, p.run_date, p.prev_run_date, g.k, g.v FROM p JOIN g ON g.dictionary = p.dictionary AND g.run_date = p.run_date),
od AS (SELECT p.dictionary, p.run_date, p.prev_run_date, g.k, g.v FROM p JOIN g ON g.dictionary = p.dictionary AND g.run_date = p.prev_run_date),
j AS (SELECT coalesce(nw.dictionary, od.dictionary) AS dictionary, coalesce(nw.run_date, od.run_date) AS run_date,
             coalesce(nw.prev_run_date, od.prev_run_date) AS prev_run_date, coalesce(nw.k, od.k) AS key,
             nw.k IS NOT NULL AS in_new, od.k IS NOT NULL AS in_old, od.v AS old_value, nw.v AS new_value
      FROM nw FULL OUTER JOIN od ON nw.dictionary = od.dictionary AND nw.run_date = od.run_date AND nw.k = od.k)
SELECT dictionary, run_date, prev_run_date, key,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'value_changed' END AS change, old_value, new_value
FROM j WHERE NOT in_old OR NOT in_new OR old_value IS DISTINCT FROM new_value
