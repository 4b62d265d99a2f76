-- Load report of a delivery into an empty warehouse: rows read, rows breaking any check
-- (each counted once) and whether all five tables pass, which publishes the load.
WITH per_table AS (
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1) OR customer_id IS NULL OR created_at IS NULL OR segment IS NULL OR city IS NULL OR FALSE) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE account_id IS NULL OR account_id IN (SELECT account_id FROM accounts GROUP BY account_id HAVING count(*) > 1) OR account_id IS NULL OR customer_id IS NULL OR opened_at IS NULL OR account_type IS NULL OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))) AS BIGINT) AS violations FROM accounts
UNION ALL
SELECT 'txns' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE txn_id IS NULL OR txn_id IN (SELECT txn_id FROM txns GROUP BY txn_id HAVING count(*) > 1) OR txn_id IS NULL OR account_id IS NULL OR txn_time IS NULL OR amount IS NULL OR channel IS NULL OR status IS NULL OR (account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL))) AS BIGINT) AS violations FROM txns
UNION ALL
SELECT 'sessions' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE session_id IS NULL OR session_id IN (SELECT session_id FROM sessions GROUP BY session_id HAVING count(*) > 1) OR session_id IS NULL OR customer_id IS NULL OR login_time IS NULL OR device_id IS NULL OR ip_country IS NULL OR success IS NULL OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))) AS BIGINT) AS violations FROM sessions
UNION ALL
SELECT 'disputes' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE dispute_id IS NULL OR dispute_id IN (SELECT dispute_id FROM disputes GROUP BY dispute_id HAVING count(*) > 1) OR dispute_id IS NULL OR account_id IS NULL OR created_time IS NULL OR reason IS NULL OR resolved IS NULL OR (account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL))) AS BIGINT) AS violations FROM disputes
)
SELECT table_name, rows_read, violations, (SELECT max(violations) FROM per_table) = 0 AS loaded FROM per_table
