SELECT strftime(order_date, '%Y-%m') AS the_month, CAST(sum(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS revenue FROM final_silver GROUP BY 1
