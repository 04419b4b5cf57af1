SELECT f.*, coalesce(r.rejected, 0) AS rejected, coalesce(r.rejected, 0) / f.distinct_keys AS reject_share
FROM (SELECT file_name, count(*) AS rows, count(DISTINCT row_id) AS distinct_keys,
             count(*) FILTER (WHERE sales IS NULL) AS null_sales, count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
             count(*) FILTER (WHERE product_id IS NULL) AS null_product,
             count(*) FILTER (WHERE CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) END IS NULL OR CASE WHEN regexp_full_match(ship_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(ship_date, '%d-%m-%Y') AS DATE) END IS NULL) AS bad_dates
      FROM all_lines GROUP BY file_name) f
LEFT JOIN (SELECT file_name, count(*) AS rejected FROM final_quarantine GROUP BY file_name) r USING (file_name)
