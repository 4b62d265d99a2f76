-- Per customer and write after its first: probability change and decision flip.
WITH w AS (SELECT DISTINCT customer_id, created_at, model_run_id, churn_proba, churn_pred FROM score_log),
l AS (
  SELECT *, lag(created_at) OVER p AS previous_created_at, lag(model_run_id) OVER p AS previous_model_run_id,
         lag(churn_proba) OVER p AS prev_proba, lag(churn_pred) OVER p AS prev_pred
  FROM w WINDOW p AS (PARTITION BY customer_id ORDER BY created_at)
)
SELECT customer_id, created_at, previous_created_at, model_run_id, previous_model_run_id,
       churn_proba - prev_proba AS delta_proba, churn_pred <> prev_pred AS flipped
FROM l WHERE previous_created_at IS NOT NULL
