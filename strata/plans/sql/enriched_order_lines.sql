SELECT s.row_id, s.order_id, s.order_date, s.ship_date, s.customer_id, s.product_id, s.location_id,
       s.ship_mode, s.order_priority, s.sales, s.quantity, s.discount, s.profit, s.shipping_cost,
       s.file_name, s.file_time, c.customer_name, c.segment, p.category, p.sub_category,
       p.product_name, l.city, l.state, l.country, l.market, l.region
FROM std_lines s
LEFT JOIN fanout_customers c ON s.customer_id = c.customer_id
LEFT JOIN fanout_products p ON s.product_id = p.product_id
LEFT JOIN fanout_locations l ON s.location_id = l.location_id
WHERE s.batch IS NULL
