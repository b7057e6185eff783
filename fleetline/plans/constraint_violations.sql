WITH l AS (
  SELECT batch_id, line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END::JSON AS j
  FROM vehicle_lines WHERE true),
a AS (SELECT *, json_extract(j, '$.attributes') AS att, json_extract(j, '$.links') AS lnk FROM l),
flat AS (
  SELECT batch_id, line,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(j, '$.id')::VARCHAR END AS id
  FROM a)
SELECT batch_id, id, count(*) AS lines FROM flat GROUP BY batch_id, id HAVING id IS NULL OR count(*) > 1
