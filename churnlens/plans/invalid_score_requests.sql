-- Requests breaking a request rule, with the names of the rules they break.
WITH reqs AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
checks AS (
  SELECT request_id, endpoint,
         customer_ids IS NULL OR len(customer_ids) = 0 AS empty_ids,
         threshold IS NOT NULL AND (threshold < 0 OR threshold > 1 OR isnan(threshold)) AS bad_threshold,
         endpoint = 'score' AND NOT (customer_ids IS NULL OR len(customer_ids) = 0)
           AND NOT (len(customer_ids) = 1 AND coalesce(length(customer_ids[1]) >= 3, false)) AS bad_id
  FROM reqs
)
SELECT request_id, endpoint,
       list_filter([CASE WHEN empty_ids THEN 'empty_ids' END,
                    CASE WHEN bad_threshold THEN 'bad_threshold' END,
                    CASE WHEN bad_id THEN 'bad_id' END], lambda x: x IS NOT NULL) AS reasons
FROM checks
WHERE empty_ids OR bad_threshold OR bad_id
