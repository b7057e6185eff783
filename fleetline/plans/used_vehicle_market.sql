WITH l AS (SELECT run_date, window_to, line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END::JSON AS j FROM vehicle_lines),
a AS (SELECT *, json_extract(j, '$.attributes') AS att FROM l),
flat AS (
  SELECT run_date, window_to, line,
    CASE WHEN json_type(j, '$."id"') = 'VARCHAR' THEN json_extract_string(j, '$."id"') WHEN json_type(j, '$."id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(j, '$."id"')::VARCHAR END AS id,
    CASE WHEN json_type(att, '$."data-pierwszej-rejestracji-w-kraju"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-pierwszej-rejestracji-w-kraju"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-pierwszej-rejestracji-w-kraju"'), '%Y-%m-%d') AS DATE) END AS first,
    CASE WHEN json_type(att, '$."data-ostatniej-rejestracji-w-kraju"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-ostatniej-rejestracji-w-kraju"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-ostatniej-rejestracji-w-kraju"'), '%Y-%m-%d') AS DATE) END AS last,
    CASE WHEN json_type(att, '$."wojewodztwo-kod"') = 'VARCHAR' THEN json_extract_string(att, '$."wojewodztwo-kod"') WHEN json_type(att, '$."wojewodztwo-kod"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."wojewodztwo-kod"')::VARCHAR END AS region
  FROM a),
versions AS (
  SELECT * FROM flat WHERE id IS NOT NULL
  UNION ALL SELECT NULL, NULL, NULL, id, data_pierwszej_rejestracji_w_kraju, data_ostatniej_rejestracji_w_kraju, wojewodztwo_kod FROM vehicle_register),
again AS (
  SELECT * FROM versions WHERE last > first
  QUALIFY row_number() OVER (PARTITION BY id, last ORDER BY run_date DESC NULLS LAST, window_to DESC NULLS LAST, line DESC NULLS LAST) = 1),
merged AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC NULLS LAST, window_to DESC NULLS LAST, line DESC NULLS LAST) = 1),
e AS (
  SELECT date_trunc('month', last)::DATE AS month, region, (last - first) / 365.25 AS years, 1 AS again, 0 AS new FROM again
  UNION ALL SELECT date_trunc('month', first)::DATE, region, NULL, 0, 1 FROM merged WHERE first IS NOT NULL)
SELECT month, region AS wojewodztwo_kod, sum(again)::BIGINT, avg(years), sum(new)::BIGINT FROM e GROUP BY 1, 2
