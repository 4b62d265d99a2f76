-- Violating rows per base table and load rule, and whether the rule passed.
SELECT 'customers' AS table_name, 'duplicate_key' AS rule, CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) = 0 AS passed FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'null_required' AS rule, CAST(count(*) FILTER (WHERE customer_id IS NULL OR created_at IS NULL OR segment IS NULL OR city IS NULL) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE customer_id IS NULL OR created_at IS NULL OR segment IS NULL OR city IS NULL) = 0 AS passed FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'orphan' AS rule, CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE FALSE) = 0 AS passed FROM customers
UNION ALL
SELECT 'accounts' AS table_name, 'duplicate_key' AS rule, CAST(count(*) FILTER (WHERE account_id IS NULL OR account_id IN (SELECT account_id FROM accounts GROUP BY account_id HAVING count(*) > 1)) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE account_id IS NULL OR account_id IN (SELECT account_id FROM accounts GROUP BY account_id HAVING count(*) > 1)) = 0 AS passed FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'null_required' AS rule, CAST(count(*) FILTER (WHERE account_id IS NULL OR customer_id IS NULL OR opened_at IS NULL OR account_type IS NULL) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE account_id IS NULL OR customer_id IS NULL OR opened_at IS NULL OR account_type IS NULL) = 0 AS passed FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'orphan' AS rule, CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) = 0 AS passed FROM accounts
UNION ALL
SELECT 'txns' AS table_name, 'duplicate_key' AS rule, CAST(count(*) FILTER (WHERE txn_id IS NULL OR txn_id IN (SELECT txn_id FROM txns GROUP BY txn_id HAVING count(*) > 1)) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE txn_id IS NULL OR txn_id IN (SELECT txn_id FROM txns GROUP BY txn_id HAVING count(*) > 1)) = 0 AS passed FROM txns
UNION ALL
SELECT 'txns' AS table_name, 'null_required' AS rule, CAST(count(*) FILTER (WHERE txn_id IS NULL OR account_id IS NULL OR txn_time IS NULL OR amount IS NULL OR channel IS NULL OR status IS NULL) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE txn_id IS NULL OR account_id IS NULL OR txn_time IS NULL OR amount IS NULL OR channel IS NULL OR status IS NULL) = 0 AS passed FROM txns
UNION ALL
SELECT 'txns' AS table_name, 'orphan' AS rule, CAST(count(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) = 0 AS passed FROM txns
UNION ALL
SELECT 'sessions' AS table_name, 'duplicate_key' AS rule, CAST(count(*) FILTER (WHERE session_id IS NULL OR session_id IN (SELECT session_id FROM sessions GROUP BY session_id HAVING count(*) > 1)) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE session_id IS NULL OR session_id IN (SELECT session_id FROM sessions GROUP BY session_id HAVING count(*) > 1)) = 0 AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'null_required' AS rule, CAST(count(*) FILTER (WHERE session_id IS NULL OR customer_id IS NULL OR login_time IS NULL OR device_id IS NULL OR ip_country IS NULL OR success IS NULL) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE session_id IS NULL OR customer_id IS NULL OR login_time IS NULL OR device_id IS NULL OR ip_country IS NULL OR success IS NULL) = 0 AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'orphan' AS rule, CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) = 0 AS passed FROM sessions
UNION ALL
SELECT 'disputes' AS table_name, 'duplicate_key' AS rule, CAST(count(*) FILTER (WHERE dispute_id IS NULL OR dispute_id IN (SELECT dispute_id FROM disputes GROUP BY dispute_id HAVING count(*) > 1)) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE dispute_id IS NULL OR dispute_id IN (SELECT dispute_id FROM disputes GROUP BY dispute_id HAVING count(*) > 1)) = 0 AS passed FROM disputes
UNION ALL
SELECT 'disputes' AS table_name, 'null_required' AS rule, CAST(count(*) FILTER (WHERE dispute_id IS NULL OR account_id IS NULL OR created_time IS NULL OR reason IS NULL OR resolved IS NULL) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE dispute_id IS NULL OR account_id IS NULL OR created_time IS NULL OR reason IS NULL OR resolved IS NULL) = 0 AS passed FROM disputes
UNION ALL
SELECT 'disputes' AS table_name, 'orphan' AS rule, CAST(count(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) = 0 AS passed FROM disputes
