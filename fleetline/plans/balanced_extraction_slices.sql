WITH RECURSIVE l AS (
  SELECT region_arg, line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END::JSON AS j
  FROM vehicle_lines WHERE pipeline = 'current'),
a AS (SELECT *, json_extract(j, '$.attributes') AS att, json_extract(j, '$.links') AS lnk FROM l),
flat AS (
  SELECT region_arg, line,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(j, '$.id')::VARCHAR END AS id,
    CASE WHEN json_type(att, '$."data-pierwszej-rejestracji-w-kraju"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-pierwszej-rejestracji-w-kraju"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-pierwszej-rejestracji-w-kraju"'), '%Y-%m-%d') AS DATE) END AS data_pierwszej_rejestracji_w_kraju
  FROM a),
counts AS (SELECT region_arg, data_pierwszej_rejestracji_w_kraju AS d, count(DISTINCT id) AS n FROM flat
           WHERE id IS NOT NULL AND data_pierwszej_rejestracji_w_kraju IS NOT NULL GROUP BY 1, 2),
ordered AS (SELECT *, row_number() OVER (PARTITION BY region_arg ORDER BY d) AS k FROM counts),
walk AS (
  SELECT region_arg, k, d AS range_from, d AS range_to, n AS total FROM ordered WHERE k = 1
  UNION ALL
  SELECT w.region_arg, o.k,
         CASE WHEN w.total + o.n <= 500 THEN w.range_from ELSE o.d END,
         o.d,
         CASE WHEN w.total + o.n <= 500 THEN w.total + o.n ELSE o.n END
  FROM walk w JOIN ordered o ON o.region_arg = w.region_arg AND o.k = w.k + 1)
SELECT region_arg, range_from, max(range_to) AS range_to, CAST(max(total) AS BIGINT) AS vehicles FROM walk GROUP BY region_arg, range_from
