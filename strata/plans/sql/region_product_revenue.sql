SELECT region, product_name, CAST(sum(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS revenue FROM final_silver GROUP BY region, product_name
