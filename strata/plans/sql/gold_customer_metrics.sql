SELECT customer_name AS customer, CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue, count(DISTINCT order_id) AS orders
FROM final_silver GROUP BY customer_name
