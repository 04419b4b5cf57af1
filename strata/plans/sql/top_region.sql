SELECT region, revenue FROM (SELECT region, CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue FROM final_silver GROUP BY region)
ORDER BY revenue DESC, region ASC NULLS LAST LIMIT 1
