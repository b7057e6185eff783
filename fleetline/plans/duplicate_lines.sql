SELECT min(line_id) AS first_line_id, count(*) AS copies, count(DISTINCT batch_id) AS files,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM vehicle_lines GROUP BY line HAVING count(*) >= 2
