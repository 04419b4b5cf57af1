SELECT c.row_id, c.copies, c.files, c.versions, s.file_name AS kept_file, s.sales AS kept_sales
FROM (SELECT row_id, count(*) AS copies, count(DISTINCT file_name) AS files,
             count(DISTINCT (row_id, order_id, order_date, ship_date, customer_id, product_id, location_id, ship_mode,
                             order_priority, sales, quantity, discount, profit, shipping_cost)) AS versions
      FROM all_lines GROUP BY row_id HAVING versions > 1) c
LEFT JOIN final_silver s USING (row_id)
