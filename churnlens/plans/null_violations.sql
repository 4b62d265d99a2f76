-- Null count of every required column of the base tables (all but txns.merchant).
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS null_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'segment' AS column_name, CAST(count(*) FILTER (WHERE segment IS NULL) AS BIGINT) AS null_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_rows FROM customers
UNION ALL
SELECT 'accounts' AS table_name, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_rows FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'opened_at' AS column_name, CAST(count(*) FILTER (WHERE opened_at IS NULL) AS BIGINT) AS null_rows FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'account_type' AS column_name, CAST(count(*) FILTER (WHERE account_type IS NULL) AS BIGINT) AS null_rows FROM accounts
UNION ALL
SELECT 'txns' AS table_name, 'txn_id' AS column_name, CAST(count(*) FILTER (WHERE txn_id IS NULL) AS BIGINT) AS null_rows FROM txns
UNION ALL
SELECT 'txns' AS table_name, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_rows FROM txns
UNION ALL
SELECT 'txns' AS table_name, 'txn_time' AS column_name, CAST(count(*) FILTER (WHERE txn_time IS NULL) AS BIGINT) AS null_rows FROM txns
UNION ALL
SELECT 'txns' AS table_name, 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_rows FROM txns
UNION ALL
SELECT 'txns' AS table_name, 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS null_rows FROM txns
UNION ALL
SELECT 'txns' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_rows FROM txns
UNION ALL
SELECT 'sessions' AS table_name, 'session_id' AS column_name, CAST(count(*) FILTER (WHERE session_id IS NULL) AS BIGINT) AS null_rows FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'login_time' AS column_name, CAST(count(*) FILTER (WHERE login_time IS NULL) AS BIGINT) AS null_rows FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'device_id' AS column_name, CAST(count(*) FILTER (WHERE device_id IS NULL) AS BIGINT) AS null_rows FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'ip_country' AS column_name, CAST(count(*) FILTER (WHERE ip_country IS NULL) AS BIGINT) AS null_rows FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'success' AS column_name, CAST(count(*) FILTER (WHERE success IS NULL) AS BIGINT) AS null_rows FROM sessions
UNION ALL
SELECT 'disputes' AS table_name, 'dispute_id' AS column_name, CAST(count(*) FILTER (WHERE dispute_id IS NULL) AS BIGINT) AS null_rows FROM disputes
UNION ALL
SELECT 'disputes' AS table_name, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_rows FROM disputes
UNION ALL
SELECT 'disputes' AS table_name, 'created_time' AS column_name, CAST(count(*) FILTER (WHERE created_time IS NULL) AS BIGINT) AS null_rows FROM disputes
UNION ALL
SELECT 'disputes' AS table_name, 'reason' AS column_name, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS null_rows FROM disputes
UNION ALL
SELECT 'disputes' AS table_name, 'resolved' AS column_name, CAST(count(*) FILTER (WHERE resolved IS NULL) AS BIGINT) AS null_rows FROM disputes
