SELECT order_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue,
       count(DISTINCT customer_id) AS customers, min(order_date) AS first_order_date, max(ship_date) AS last_ship_date
FROM final_silver WHERE order_id IS NOT NULL GROUP BY order_id
