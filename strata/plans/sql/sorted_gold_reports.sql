WITH gold AS (
  SELECT 'gold_sales_daily' AS gold_table, CAST(order_date AS VARCHAR) AS label, sum(CAST(sales AS DECIMAL(28,6))) AS total, CAST(NULL AS BIGINT) AS orders
  FROM final_silver GROUP BY order_date
  UNION ALL
  SELECT 'gold_sales_region', region, sum(CAST(sales AS DECIMAL(28,6))), NULL FROM final_silver GROUP BY region
  UNION ALL
  SELECT 'gold_sales_category', category, sum(CAST(sales AS DECIMAL(28,6))), NULL FROM final_silver GROUP BY category
  UNION ALL
  SELECT 'gold_customer_metrics', customer_name, sum(CAST(sales AS DECIMAL(28,6))), count(DISTINCT order_id) FROM final_silver GROUP BY customer_name
), rounded AS (SELECT gold_table, label, CAST(round(total, 2) AS DOUBLE) AS revenue, orders FROM gold)
SELECT gold_table, row_number() OVER (PARTITION BY gold_table ORDER BY revenue DESC, label ASC NULLS LAST) AS position, label, revenue, orders
FROM rounded
