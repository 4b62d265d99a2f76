-- The fate of every transaction, login and dispute row with respect to the mart.
WITH anchor AS (SELECT max(txn_time) AS as_of FROM txns),
linked_accounts AS (
    SELECT DISTINCT a.account_id FROM accounts a
    WHERE a.customer_id IN (SELECT customer_id FROM customers)
),
txn_fates AS (
    SELECT CASE
             WHEN t.account_id IS NULL OR t.account_id NOT IN (SELECT account_id FROM linked_accounts) THEN 'unlinked'
             WHEN anchor.as_of IS NULL OR t.txn_time < anchor.as_of - INTERVAL 30 DAY THEN 'outside_window'
             WHEN t.txn_time > anchor.as_of THEN 'after_as_of'
             WHEN t.status NOT IN ('SUCCESS', 'FAILED', 'PENDING') THEN 'status_ignored'
             ELSE 'counted' END AS fate
    FROM txns t CROSS JOIN anchor
),
session_fates AS (
    SELECT CASE
             WHEN s.customer_id IS NULL OR s.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'unlinked'
             WHEN anchor.as_of IS NULL OR s.login_time < anchor.as_of - INTERVAL 30 DAY THEN 'outside_window'
             WHEN s.login_time > anchor.as_of THEN 'after_as_of'
             ELSE 'counted' END AS fate
    FROM sessions s CROSS JOIN anchor
),
dispute_fates AS (
    SELECT CASE
             WHEN d.account_id IS NULL OR d.account_id NOT IN (SELECT account_id FROM linked_accounts) THEN 'unlinked'
             WHEN anchor.as_of IS NULL OR d.created_time < anchor.as_of - INTERVAL 30 DAY THEN 'outside_window'
             WHEN d.created_time > anchor.as_of THEN 'after_as_of'
             ELSE 'counted' END AS fate
    FROM disputes d CROSS JOIN anchor
)
SELECT 'txns' AS table_name, fate, CAST(count(*) AS BIGINT) AS source_rows FROM txn_fates GROUP BY fate
UNION ALL
SELECT 'sessions', fate, CAST(count(*) AS BIGINT) FROM session_fates GROUP BY fate
UNION ALL
SELECT 'disputes', fate, CAST(count(*) AS BIGINT) FROM dispute_fates GROUP BY fate
