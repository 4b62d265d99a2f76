-- Each current score traced to its registered training run.
WITH cur AS (
  SELECT customer_id, as_of, model_run_id, churn_proba, churn_pred, threshold, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) AS rn FROM score_log)
  WHERE rn = 1
)
SELECT s.customer_id, s.model_run_id, s.churn_proba, s.as_of, s.created_at,
       r.experiment, r.status AS run_status, r.start_time AS run_start_time, r.model_path,
       r.run_id IS NOT NULL AS run_found
FROM cur s LEFT JOIN model_runs r ON r.run_id = s.model_run_id
