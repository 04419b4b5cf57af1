SELECT order_date AS date, CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue, count(*) AS lines
FROM final_silver WHERE file_name IN (SELECT file_name FROM order_line_batches) GROUP BY order_date
