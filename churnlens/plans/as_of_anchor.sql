-- The data's "now": latest transaction time over every row.
SELECT max(txn_time) AS as_of FROM txns
