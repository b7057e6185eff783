WITH l AS (
  SELECT line_id, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END::JSON AS j FROM vehicle_lines),
a AS (SELECT line_id, j, json_extract(j, '$.attributes') AS att FROM l)
SELECT line_id,
  CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id')
       WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(j, '$.id')::VARCHAR END AS id,
  CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
  CASE WHEN json_type(j, '$.links.self') = 'VARCHAR' THEN json_extract_string(j, '$.links.self') END AS link_self,
  CASE WHEN json_type(att, '$.typ') = 'VARCHAR' THEN json_extract_string(att, '$.typ')
       WHEN json_type(att, '$.typ') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$.typ')::VARCHAR END AS typ_attr,
  CASE WHEN json_type(att, '$."dopuszczalna-masa-calkowita"') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract_string(att, '$."dopuszczalna-masa-calkowita"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract_string(att, '$."dopuszczalna-masa-calkowita"') AS INTEGER) END AS dmc,
  CASE WHEN json_type(att, '$.marka') = 'VARCHAR' THEN json_extract_string(att, '$.marka')
       WHEN json_type(att, '$.marka') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$.marka')::VARCHAR END AS marka,
  CASE WHEN json_type(att, '$."rok-produkcji"') = 'VARCHAR' THEN json_extract_string(att, '$."rok-produkcji"')
       WHEN json_type(att, '$."rok-produkcji"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."rok-produkcji"')::VARCHAR END AS rok_produkcji,
  CASE WHEN json_type(att, '$."data-pierwszej-rejestracji-w-kraju"') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(att, '$."data-pierwszej-rejestracji-w-kraju"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(json_extract_string(att, '$."data-pierwszej-rejestracji-w-kraju"'), '%Y-%m-%d') AS DATE) END
    AS data_pierwszej_rejestracji_w_kraju,
  CASE WHEN json_type(att, '$."pojemnosc-skokowa-silnika"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(att, '$."pojemnosc-skokowa-silnika"') AS DOUBLE) END AS pojemnosc_skokowa_silnika,
  CASE WHEN json_type(att, '$."masa-wlasna"') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract_string(att, '$."masa-wlasna"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract_string(att, '$."masa-wlasna"') AS INTEGER) END AS masa_wlasna,
  CASE WHEN json_type(att, '$.hak') = 'BOOLEAN' THEN json_extract_string(att, '$.hak') = 'true' END AS hak,
  CASE WHEN json_type(att, '$."wojewodztwo-kod"') = 'VARCHAR' THEN json_extract_string(att, '$."wojewodztwo-kod"')
       WHEN json_type(att, '$."wojewodztwo-kod"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."wojewodztwo-kod"')::VARCHAR END AS wojewodztwo_kod
FROM a
