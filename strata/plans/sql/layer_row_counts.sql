SELECT 'bronze' AS layer, 'bronze_order_lines' AS table_name, count(*) AS rows FROM order_lines UNION ALL SELECT 'bronze' AS layer, 'bronze_order_line_batches' AS table_name, count(*) AS rows FROM order_line_batches UNION ALL SELECT 'bronze' AS layer, 'bronze_customer_accounts' AS table_name, count(*) AS rows FROM customer_accounts UNION ALL SELECT 'bronze' AS layer, 'bronze_account_updates' AS table_name, count(*) AS rows FROM account_updates UNION ALL SELECT 'bronze' AS layer, 'bronze_product_catalog' AS table_name, count(*) AS rows FROM product_catalog UNION ALL SELECT 'bronze' AS layer, 'bronze_store_locations' AS table_name, count(*) AS rows FROM store_locations UNION ALL SELECT 'bronze' AS layer, 'bronze_category_map' AS table_name, count(*) AS rows FROM category_map UNION ALL SELECT 'bronze' AS layer, 'bronze_region_markets' AS table_name, count(*) AS rows FROM region_markets UNION ALL SELECT 'bronze' AS layer, 'bronze_ship_mode_codes' AS table_name, count(*) AS rows FROM ship_mode_codes UNION ALL SELECT 'silver', 'silver_orders', count(*) FROM final_silver UNION ALL SELECT 'silver', 'silver_rejected_orders', count(*) FROM final_quarantine UNION ALL SELECT 'gold', 'gold_sales_daily', count(DISTINCT coalesce(CAST(order_date AS VARCHAR), '<null>')) FROM final_silver UNION ALL SELECT 'gold', 'gold_sales_region', count(*) FROM (SELECT region FROM final_silver GROUP BY region) UNION ALL SELECT 'gold', 'gold_sales_category', count(*) FROM (SELECT category FROM final_silver GROUP BY category) UNION ALL SELECT 'gold', 'gold_customer_metrics', count(*) FROM (SELECT customer_name FROM final_silver GROUP BY customer_name)
