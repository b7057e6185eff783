WITH l AS (
  SELECT run_date, region_arg, window_from, window_to, landed_at, line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END::JSON AS j
  FROM vehicle_lines WHERE pipeline = 'current'),
a AS (SELECT *, json_extract(j, '$.attributes') AS att, json_extract(j, '$.links') AS lnk FROM l),
flat AS (
  SELECT run_date, region_arg, window_from, window_to, landed_at, line,
    CASE WHEN json_type(att, '$."data-pierwszej-rejestracji-w-kraju"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-pierwszej-rejestracji-w-kraju"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-pierwszej-rejestracji-w-kraju"'), '%Y-%m-%d') AS DATE) END AS data_pierwszej_rejestracji_w_kraju
  FROM a)
SELECT run_date, region_arg, count(*) AS lines,
       count(*) FILTER (WHERE landed_at >= CAST(run_date AS TIMESTAMP) + INTERVAL 2 DAY) AS landed_late,
       count(*) FILTER (WHERE data_pierwszej_rejestracji_w_kraju < window_from) AS before_window,
       count(*) FILTER (WHERE data_pierwszej_rejestracji_w_kraju > window_to) AS after_window,
       count(*) FILTER (WHERE data_pierwszej_rejestracji_w_kraju IS NULL) AS no_date
FROM flat GROUP BY 1, 2
