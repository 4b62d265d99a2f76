-- Churn risk by segment over the current scores of known customers.
WITH cur AS (
  SELECT customer_id, as_of, model_run_id, churn_proba, churn_pred, threshold, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC) AS rn FROM score_log)
  WHERE rn = 1
)
SELECT c.segment, CAST(count(*) AS BIGINT) AS customers, avg(s.churn_proba) AS mean_churn_proba,
       CAST(count(*) FILTER (WHERE s.churn_pred = 1) AS BIGINT) AS flagged,
       count(*) FILTER (WHERE s.churn_pred = 1) / count(*)::DOUBLE AS flagged_share
FROM cur s JOIN customers c ON c.customer_id = s.customer_id
GROUP BY c.segment
