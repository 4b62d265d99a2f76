-- One row per run and logged metric; runs without metrics give one row of nulls.
WITH r AS (
  SELECT run_id, experiment, start_time, status,
         list_filter(params, lambda p: p.key = 'model')[1].value AS model, metrics
  FROM model_runs
)
SELECT run_id, experiment, start_time, status, model, m.key AS metric, m.value AS value
FROM r, unnest(metrics) AS u(m)
UNION ALL
SELECT run_id, experiment, start_time, status, model, NULL, NULL FROM r WHERE len(metrics) = 0 OR metrics IS NULL
