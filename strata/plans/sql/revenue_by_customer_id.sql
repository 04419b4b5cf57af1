SELECT customer_id, CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS lines
FROM final_silver GROUP BY customer_id
