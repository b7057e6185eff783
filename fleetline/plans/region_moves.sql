WITH l AS (
  SELECT run_date, window_to, line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END::JSON AS j
  FROM vehicle_lines WHERE true),
a AS (SELECT *, json_extract(j, '$.attributes') AS att, json_extract(j, '$.links') AS lnk FROM l),
flat AS (
  SELECT run_date, window_to, line,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(j, '$.id')::VARCHAR END AS id,
    CASE WHEN json_type(att, '$."wojewodztwo-kod"') = 'VARCHAR' THEN json_extract_string(att, '$."wojewodztwo-kod"') WHEN json_type(att, '$."wojewodztwo-kod"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."wojewodztwo-kod"')::VARCHAR END AS wojewodztwo_kod
  FROM a),
latest AS (SELECT id, wojewodztwo_kod FROM flat WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, window_to DESC, line DESC) = 1)
SELECT r.wojewodztwo_kod AS from_code, l.wojewodztwo_kod AS to_code, count(*) AS vehicles
FROM vehicle_register r JOIN latest l ON l.id = r.id
WHERE r.wojewodztwo_kod IS DISTINCT FROM l.wojewodztwo_kod GROUP BY 1, 2
