SELECT customer_id, count(*) AS order_days, avg(gap) AS avg_gap, CAST(max(gap) AS INTEGER) AS max_gap
FROM (SELECT customer_id, order_date, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
      FROM (SELECT DISTINCT customer_id, order_date FROM customer_lines))
GROUP BY customer_id HAVING count(*) >= 2
