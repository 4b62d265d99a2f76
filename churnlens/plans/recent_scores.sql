-- Five most recently written current scores, ties by customer_id.
WITH cur AS (
  SELECT customer_id, as_of, model_run_id, churn_proba, churn_pred, threshold, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) AS rn FROM score_log)
  WHERE rn = 1
)
SELECT * FROM cur ORDER BY created_at DESC, customer_id LIMIT 5
