-- Rows written per exported base table: every row of the table.
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM customers
UNION ALL
SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM accounts
UNION ALL
SELECT 'txns' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM txns
UNION ALL
SELECT 'sessions' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM sessions
UNION ALL
SELECT 'disputes' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM disputes
