-- Current scores per model run and whether the run is registered.
WITH cur AS (
  SELECT customer_id, as_of, model_run_id, churn_proba, churn_pred, threshold, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) AS rn FROM score_log)
  WHERE rn = 1
)
SELECT s.model_run_id, CAST(count(*) AS BIGINT) AS customers, avg(s.churn_proba) AS mean_churn_proba,
       CAST(count(*) FILTER (WHERE s.churn_pred = 1) AS BIGINT) AS flagged,
       min(s.as_of) AS oldest_as_of, max(s.as_of) AS newest_as_of,
       s.model_run_id IN (SELECT run_id FROM model_runs) AS in_registry
FROM cur s GROUP BY s.model_run_id
