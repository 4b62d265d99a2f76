-- Stored spellings of the enumerated columns and whether each is canonical.
SELECT 'customers' AS table_name, 'segment' AS column_name, segment AS value, CAST(count(*) AS BIGINT) AS rows,
       coalesce(segment IN ('mass', 'affluent', 'sme'), false) AS canonical
FROM customers GROUP BY segment
UNION ALL
SELECT 'accounts' AS table_name, 'account_type' AS column_name, account_type AS value, CAST(count(*) AS BIGINT) AS rows,
       coalesce(account_type IN ('savings', 'payroll', 'debit'), false) AS canonical
FROM accounts GROUP BY account_type
UNION ALL
SELECT 'txns' AS table_name, 'channel' AS column_name, channel AS value, CAST(count(*) AS BIGINT) AS rows,
       coalesce(channel IN ('mobile', 'web', 'atm'), false) AS canonical
FROM txns GROUP BY channel
UNION ALL
SELECT 'txns' AS table_name, 'status' AS column_name, status AS value, CAST(count(*) AS BIGINT) AS rows,
       coalesce(status IN ('SUCCESS', 'PENDING', 'FAILED'), false) AS canonical
FROM txns GROUP BY status
UNION ALL
SELECT 'disputes' AS table_name, 'reason' AS column_name, reason AS value, CAST(count(*) AS BIGINT) AS rows,
       coalesce(reason IN ('unrecognized', 'failed_but_debited', 'duplicate'), false) AS canonical
FROM disputes GROUP BY reason
