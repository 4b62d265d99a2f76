-- Per write-back replayed in created_at order: rows written, keys inserted and replaced.
WITH w AS (SELECT DISTINCT customer_id, created_at, model_run_id, as_of, threshold FROM score_log),
f AS (SELECT customer_id, min(created_at) AS first_at FROM w GROUP BY customer_id)
SELECT w.created_at, any_value(w.model_run_id) AS model_run_id, any_value(w.as_of) AS as_of,
       any_value(w.threshold) AS threshold,
       CAST(count(*) AS BIGINT) AS rows_written,
       CAST(count(*) FILTER (WHERE w.created_at = f.first_at) AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE w.created_at <> f.first_at) AS BIGINT) AS updated
FROM w JOIN f USING (customer_id)
GROUP BY w.created_at
