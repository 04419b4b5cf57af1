SELECT 'gold_sales_daily' AS gold_table, count(*) AS rows, CAST(sum(CAST(revenue AS DECIMAL(38,2))) AS DOUBLE) AS revenue_total
FROM (SELECT order_date, round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS revenue FROM final_silver GROUP BY order_date)
UNION ALL
SELECT 'gold_sales_region' AS gold_table, count(*) AS rows, CAST(sum(CAST(revenue AS DECIMAL(38,2))) AS DOUBLE) AS revenue_total
FROM (SELECT region, round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS revenue FROM final_silver GROUP BY region)
UNION ALL
SELECT 'gold_sales_category' AS gold_table, count(*) AS rows, CAST(sum(CAST(revenue AS DECIMAL(38,2))) AS DOUBLE) AS revenue_total
FROM (SELECT category, round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS revenue FROM final_silver GROUP BY category)
UNION ALL
SELECT 'gold_customer_metrics' AS gold_table, count(*) AS rows, CAST(sum(CAST(revenue AS DECIMAL(38,2))) AS DOUBLE) AS revenue_total
FROM (SELECT customer_name, round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS revenue FROM final_silver GROUP BY customer_name)
