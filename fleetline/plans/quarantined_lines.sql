WITH l AS (
  SELECT line_id, batch_id, source_file, line_no,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END::JSON AS j
  FROM vehicle_lines)
SELECT line_id, batch_id, source_file, line_no, CASE WHEN is_object THEN 'null_id' ELSE 'invalid_json' END AS reason
FROM l
WHERE NOT is_object OR coalesce(json_type(j, '$.id'), 'NULL') = 'NULL'
