WITH f AS (SELECT batch_id, any_value(pipeline) AS pipeline, any_value(run_date) AS run_date, any_value(region_arg) AS region_arg,
                  any_value(source_file) AS source_file, count(*) AS lines FROM vehicle_lines GROUP BY 1),
a AS (SELECT batch_id, count(*) AS attempts FROM ingest_log GROUP BY 1)
SELECT f.batch_id, pipeline, run_date, region_arg, source_file, lines, coalesce(attempts, 0) AS attempts
FROM f LEFT JOIN a USING (batch_id)
WHERE NOT EXISTS (SELECT 1 FROM ingest_log g WHERE g.batch_id = f.batch_id AND g.status = 'done')
