-- The three smallest distinct customer ids.
SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL ORDER BY customer_id LIMIT 3
