-- Row count of each base table.
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL
SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM accounts
UNION ALL
SELECT 'txns' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM txns
UNION ALL
SELECT 'sessions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sessions
UNION ALL
SELECT 'disputes' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM disputes
