WITH periods AS (
  SELECT last_day - (n - 1) AS first_day, last_day
  FROM (SELECT CAST(unnest(range(min(order_date), max(order_date) + 1, INTERVAL 1 DAY)) AS DATE) AS last_day FROM final_silver),
       (VALUES (7), (30), (90), (365)) AS lengths(n)
), days AS (SELECT DISTINCT order_date, customer_id FROM final_silver WHERE customer_id IS NOT NULL)
SELECT first_day, last_day, count(DISTINCT customer_id) AS customers
FROM periods LEFT JOIN days ON order_date BETWEEN first_day AND last_day
GROUP BY first_day, last_day
