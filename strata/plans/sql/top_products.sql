SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name ASC NULLS LAST) AS INTEGER) AS rank, product_name, revenue
FROM (SELECT product_name, CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue FROM final_silver GROUP BY product_name)
ORDER BY revenue DESC, product_name ASC NULLS LAST LIMIT 5
