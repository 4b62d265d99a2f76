-- The 100 flagged customers with the highest churn probability.
WITH cur AS (
  SELECT customer_id, as_of, model_run_id, churn_proba, churn_pred, threshold, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) AS rn FROM score_log)
  WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY s.churn_proba DESC, s.customer_id) AS INTEGER) AS rank,
       s.customer_id, s.churn_proba, c.segment, c.city
FROM (SELECT * FROM cur WHERE churn_pred = 1 ORDER BY churn_proba DESC, customer_id LIMIT 100) s
LEFT JOIN customers c ON c.customer_id = s.customer_id
