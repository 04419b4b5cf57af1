SELECT customer_id, max(order_date) AS last_order_date,
       CAST((SELECT max(order_date) FROM final_silver) - max(order_date) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE) AS monetary
FROM customer_lines GROUP BY customer_id
