-- Null or repeated key values of each base table.
SELECT 'customers' AS table_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'accounts', account_id, CAST(count(*) AS BIGINT) FROM accounts GROUP BY account_id
HAVING account_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'txns', txn_id, CAST(count(*) AS BIGINT) FROM txns GROUP BY txn_id
HAVING txn_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'sessions', session_id, CAST(count(*) AS BIGINT) FROM sessions GROUP BY session_id
HAVING session_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'disputes', dispute_id, CAST(count(*) AS BIGINT) FROM disputes GROUP BY dispute_id
HAVING dispute_id IS NULL OR count(*) > 1
