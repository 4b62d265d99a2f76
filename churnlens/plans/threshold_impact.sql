-- Customers flagged at each candidate threshold 0.0, 0.1, ..., 1.0.
WITH cur AS (
  SELECT customer_id, as_of, model_run_id, churn_proba, churn_pred, threshold, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) AS rn FROM score_log)
  WHERE rn = 1
)
SELECT t.threshold, CAST(count(s.customer_id) AS BIGINT) AS flagged,
       count(s.customer_id) / (SELECT count(*) FROM cur)::DOUBLE AS flagged_share
FROM (SELECT round(range / 10.0, 1)::DOUBLE AS threshold FROM range(11)) t
LEFT JOIN cur s ON s.churn_proba >= t.threshold
GROUP BY t.threshold
