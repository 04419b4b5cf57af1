SELECT 'customer_accounts' AS dimension, customer_id AS key_value, count(*) AS copies, count(DISTINCT (customer_id, customer_name, segment, created_at)) AS distinct_versions
FROM customer_accounts GROUP BY customer_id HAVING count(*) >= 2 UNION ALL SELECT 'product_catalog' AS dimension, product_id AS key_value, count(*) AS copies, count(DISTINCT (product_id, category, sub_category, product_name, list_price)) AS distinct_versions
FROM product_catalog GROUP BY product_id HAVING count(*) >= 2 UNION ALL SELECT 'store_locations' AS dimension, location_id AS key_value, count(*) AS copies, count(DISTINCT (location_id, city, state, country, market, region)) AS distinct_versions
FROM store_locations GROUP BY location_id HAVING count(*) >= 2
