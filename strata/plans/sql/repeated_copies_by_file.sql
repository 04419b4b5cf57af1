SELECT file_name, CAST(sum(n) - sum(v) AS BIGINT) AS exact_repeats, count(*) FILTER (WHERE v >= 2) AS conflicting_keys
FROM (SELECT file_name, row_id, count(*) AS n,
             count(DISTINCT (row_id, order_id, order_date, ship_date, customer_id, product_id, location_id, ship_mode,
                             order_priority, sales, quantity, discount, profit, shipping_cost, file_name, file_time)) AS v
      FROM all_lines GROUP BY file_name, row_id)
GROUP BY file_name
