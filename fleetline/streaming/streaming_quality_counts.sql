WITH l AS (
  SELECT landed_at, batch_id, line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END::JSON AS j
  FROM vehicle_lines WHERE true),
a AS (SELECT *, json_extract(j, '$.attributes') AS att, json_extract(j, '$.links') AS lnk FROM l),
flat AS (
  SELECT landed_at, batch_id, line,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(j, '$.id')::VARCHAR END AS id
  FROM a)
SELECT date_trunc('hour', landed_at) AS window_start, count(*) AS lines,
       count(*) FILTER (WHERE NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END) AS invalid_json,
       count(*) FILTER (WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AND id IS NULL) AS null_id,
       count(DISTINCT batch_id) AS files
FROM flat GROUP BY 1
