-- Per experiment, the run with the latest start_time (any status), ties by run_id.
SELECT experiment, run_id, start_time, status, model_path
FROM (SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id) AS rn FROM model_runs)
WHERE rn = 1
