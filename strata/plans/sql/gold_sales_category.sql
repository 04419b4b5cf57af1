SELECT category, CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue FROM final_silver GROUP BY category
