SELECT file_name, count(*) AS late_lines, CAST(max(lateness) AS INTEGER) AS max_lateness,
       coalesce(CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE), 0.0) AS late_sales
FROM (SELECT *, CAST(timezone('UTC', file_time) AS DATE) - CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) END AS lateness FROM order_line_batches)
WHERE lateness > 7 GROUP BY file_name
