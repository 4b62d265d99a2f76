-- Child rows whose non-null reference names no parent key.
SELECT 'accounts' AS table_name, account_id AS row_key, customer_id AS missing_value FROM accounts
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'txns' AS table_name, txn_id AS row_key, account_id AS missing_value FROM txns
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION ALL
SELECT 'sessions' AS table_name, session_id AS row_key, customer_id AS missing_value FROM sessions
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'disputes' AS table_name, dispute_id AS row_key, account_id AS missing_value FROM disputes
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
