-- Every dispute whose account exists, with the owning customer.
SELECT d.dispute_id, d.account_id, d.created_time, d.reason, d.resolved, a.customer_id
FROM disputes d JOIN accounts a ON a.account_id = d.account_id
