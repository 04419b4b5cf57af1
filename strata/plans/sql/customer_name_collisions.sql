SELECT customer_name, count(DISTINCT customer_id) AS ids FROM customer_accounts
WHERE customer_name IS NOT NULL GROUP BY customer_name HAVING count(DISTINCT customer_id) >= 2
