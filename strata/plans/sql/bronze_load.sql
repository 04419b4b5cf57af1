SELECT 'order_lines' AS table_name, 'bronze_order_lines' AS bronze_table, count(*) AS rows, true AS audited FROM order_lines UNION ALL SELECT 'order_line_batches' AS table_name, 'bronze_order_line_batches' AS bronze_table, count(*) AS rows, true AS audited FROM order_line_batches UNION ALL SELECT 'customer_accounts' AS table_name, 'bronze_customer_accounts' AS bronze_table, count(*) AS rows, true AS audited FROM customer_accounts UNION ALL SELECT 'account_updates' AS table_name, 'bronze_account_updates' AS bronze_table, count(*) AS rows, true AS audited FROM account_updates UNION ALL SELECT 'product_catalog' AS table_name, 'bronze_product_catalog' AS bronze_table, count(*) AS rows, true AS audited FROM product_catalog UNION ALL SELECT 'store_locations' AS table_name, 'bronze_store_locations' AS bronze_table, count(*) AS rows, true AS audited FROM store_locations UNION ALL SELECT 'category_map' AS table_name, 'bronze_category_map' AS bronze_table, count(*) AS rows, true AS audited FROM category_map UNION ALL SELECT 'region_markets' AS table_name, 'bronze_region_markets' AS bronze_table, count(*) AS rows, true AS audited FROM region_markets UNION ALL SELECT 'ship_mode_codes' AS table_name, 'bronze_ship_mode_codes' AS bronze_table, count(*) AS rows, true AS audited FROM ship_mode_codes
