-- Every transaction whose account exists, with the owning customer.
SELECT t.txn_id, t.account_id, t.txn_time, t.amount, t.channel, t.merchant, t.status, a.customer_id
FROM txns t JOIN accounts a ON a.account_id = t.account_id
