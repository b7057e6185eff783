WITH l AS (
  SELECT batch_id, run_date, line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END::JSON AS j
  FROM vehicle_lines WHERE pipeline = 'current'),
a AS (SELECT *, json_extract(j, '$.attributes') AS att, json_extract(j, '$.links') AS lnk FROM l),
flat AS (
  SELECT batch_id, run_date, line,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(j, '$.id')::VARCHAR END AS id
  FROM a),
k AS (SELECT batch_id, id, count(*) AS n FROM flat GROUP BY 1, 2)
SELECT batch_id, (SELECT min(run_date) FROM vehicle_lines v WHERE v.batch_id = k.batch_id) AS run_date,
       bool_and(id IS NOT NULL AND n = 1) AS accepted,
       CASE WHEN bool_and(id IS NOT NULL AND n = 1) THEN sum(n) ELSE 0 END::BIGINT AS affected
FROM k GROUP BY batch_id
