-- Keyed score table: per customer, the row of its latest write.
SELECT customer_id, as_of, model_run_id, churn_proba, churn_pred, threshold, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) AS rn FROM score_log)
WHERE rn = 1
