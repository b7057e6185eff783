WITH fin AS (SELECT batch_id, max(finished_at) AS finished FROM ingest_log WHERE status = 'done' GROUP BY 1),
f AS (SELECT pipeline, run_date, batch_id, count(*) AS n, min(landed_at) AS lo, max(landed_at) AS hi FROM vehicle_lines GROUP BY 1, 2, 3)
SELECT pipeline, run_date, count(*) AS files, sum(n)::BIGINT AS lines, min(lo) AS first_landed, max(hi) AS last_landed,
       count(fin.batch_id) AS done_files, max(finished) AS last_finished,
       epoch(max(hi) - CAST(run_date AS TIMESTAMP)) / 3600.0 AS max_delay_hours
FROM f LEFT JOIN fin USING (batch_id) GROUP BY 1, 2
