SELECT 'customer' AS key_type, customer_id AS key_value, count(*) AS lines, coalesce(CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE), 0.0) AS sales_total
FROM all_lines WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_accounts WHERE customer_id IS NOT NULL) GROUP BY customer_id UNION ALL SELECT 'product' AS key_type, product_id AS key_value, count(*) AS lines, coalesce(CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE), 0.0) AS sales_total
FROM all_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL) GROUP BY product_id UNION ALL SELECT 'location' AS key_type, location_id AS key_value, count(*) AS lines, coalesce(CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE), 0.0) AS sales_total
FROM all_lines WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM store_locations WHERE location_id IS NOT NULL) GROUP BY location_id
