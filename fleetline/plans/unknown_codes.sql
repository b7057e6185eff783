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
  QUALIFY row_number() OVER (PARTITION BY id_slownika, klucz_slownika ORDER BY pos NULLS FIRST) = 1)
SELECT 'wojewodztwo_kod' AS column_name, wojewodztwo_kod AS value, count(*) AS vehicles FROM vehicle_register WHERE wojewodztwo_kod IS NOT NULL AND wojewodztwo_kod NOT IN (SELECT klucz_slownika FROM refreshed WHERE id_slownika = 'wojewodztwa' AND klucz_slownika IS NOT NULL AND klucz_slownika IS NOT NULL) GROUP BY 2
  UNION ALL
  SELECT 'wlasciciel_wojewodztwo_kod' AS column_name, wlasciciel_wojewodztwo_kod AS value, count(*) AS vehicles FROM vehicle_register WHERE wlasciciel_wojewodztwo_kod IS NOT NULL AND wlasciciel_wojewodztwo_kod NOT IN (SELECT klucz_slownika FROM refreshed WHERE id_slownika = 'wojewodztwa' AND klucz_slownika IS NOT NULL AND klucz_slownika IS NOT NULL) GROUP BY 2
  UNION ALL
  SELECT 'marka' AS column_name, marka AS value, count(*) AS vehicles FROM vehicle_register WHERE marka IS NOT NULL AND marka NOT IN (SELECT wartosc_slownika FROM refreshed WHERE id_slownika = 'marka' AND klucz_slownika IS NOT NULL AND wartosc_slownika IS NOT NULL) GROUP BY 2
  UNION ALL
  SELECT 'rodzaj_pojazdu' AS column_name, rodzaj_pojazdu AS value, count(*) AS vehicles FROM vehicle_register WHERE rodzaj_pojazdu IS NOT NULL AND rodzaj_pojazdu NOT IN (SELECT wartosc_slownika FROM refreshed WHERE id_slownika = 'rodzaj-pojazdu' AND klucz_slownika IS NOT NULL AND wartosc_slownika IS NOT NULL) GROUP BY 2
  UNION ALL
  SELECT 'rodzaj_paliwa' AS column_name, rodzaj_paliwa AS value, count(*) AS vehicles FROM vehicle_register WHERE rodzaj_paliwa IS NOT NULL AND rodzaj_paliwa NOT IN (SELECT wartosc_slownika FROM refreshed WHERE id_slownika = 'rodzaj-paliwa' AND klucz_slownika IS NOT NULL AND wartosc_slownika IS NOT NULL) GROUP BY 2
  UNION ALL
  SELECT 'pochodzenie_pojazdu' AS column_name, pochodzenie_pojazdu AS value, count(*) AS vehicles FROM vehicle_register WHERE pochodzenie_pojazdu IS NOT NULL AND pochodzenie_pojazdu NOT IN (SELECT wartosc_slownika FROM refreshed WHERE id_slownika = 'pochodzenie-pojazdu' AND klucz_slownika IS NOT NULL AND wartosc_slownika IS NOT NULL) GROUP BY 2
  UNION ALL
  SELECT 'sposob_produkcji' AS column_name, sposob_produkcji AS value, count(*) AS vehicles FROM vehicle_register WHERE sposob_produkcji IS NOT NULL AND sposob_produkcji NOT IN (SELECT wartosc_slownika FROM refreshed WHERE id_slownika = 'sposob-produkcji' AND klucz_slownika IS NOT NULL AND wartosc_slownika IS NOT NULL) GROUP BY 2
