WITH l AS (
  SELECT pipeline, run_date, window_to, line,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END::JSON AS j
  FROM vehicle_lines WHERE true),
a AS (SELECT *, json_extract(j, '$.attributes') AS att FROM l),
flat AS (
  SELECT run_date, window_to, line,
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
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, window_to DESC, line DESC) = 1),
merged AS (
  SELECT id, marka, rodzaj_paliwa, masa_wlasna, data_ostatniej_rejestracji_w_kraju, data_wyrejestrowania_pojazdu, przyczyna_wyrejestrowania_pojazdu, data_wprowadzenia_danych, wlasciciel_wojewodztwo_kod, wojewodztwo_kod FROM vehicle_register r WHERE NOT EXISTS (SELECT 1 FROM latest b WHERE b.id = r.id)
  UNION ALL SELECT id, marka, rodzaj_paliwa, masa_wlasna, data_ostatniej_rejestracji_w_kraju, data_wyrejestrowania_pojazdu, przyczyna_wyrejestrowania_pojazdu, data_wprowadzenia_danych, wlasciciel_wojewodztwo_kod, wojewodztwo_kod FROM latest),
latest_docs AS (
  SELECT doc::JSON AS dj FROM dictionary_docs
  QUALIFY row_number() OVER (PARTITION BY dictionary ORDER BY run_date DESC, fetched_at DESC, doc_id DESC) = 1),
h AS (SELECT json_extract_string(dj, '$.data.id') AS id_slownika,
             json_extract(dj, '$.data.attributes."dostepne-rekordy-slownika"') AS arr FROM latest_docs),
n AS (SELECT *, CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) ELSE 0 END AS len FROM h),
e AS (SELECT id_slownika, i AS pos, json_extract(arr, '$[' || i || ']') AS el FROM n, range(0, 100000) r(i) WHERE i < len),
f AS (SELECT id_slownika, pos, json_extract_string(el, '$."klucz-slownika"') AS k, json_extract_string(el, '$."wartosc-slownika"') AS v FROM e),
g AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY id_slownika, k ORDER BY pos) = 1),
names AS (SELECT k AS region_code, v AS region_name FROM g WHERE id_slownika = 'wojewodztwa' AND k IS NOT NULL)
SELECT m.wojewodztwo_kod, names.region_name, m.rodzaj_paliwa, count(*) AS vehicles
FROM merged m LEFT JOIN names ON m.wojewodztwo_kod = names.region_code
GROUP BY 1, 2, 3
