SELECT s.region, s.row_id, s.order_id, s.order_date, s.ship_date, s.customer_id, s.product_id, s.location_id,
       s.ship_mode, s.order_priority, s.sales, s.quantity, s.discount, s.profit, s.shipping_cost, s.file_name,
       s.file_time, s.customer_name, s.segment, s.category, s.sub_category, s.product_name, s.city, s.state,
       s.country, s.market, m.market AS region_market
FROM final_silver s
LEFT JOIN (SELECT CASE WHEN region IS NOT NULL THEN array_to_string(list_transform(
                  string_split(lower(trim(region, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS r,
                  market FROM region_markets) m ON s.region = m.r
