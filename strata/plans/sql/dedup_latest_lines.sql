SELECT * EXCLUDE (pick) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY file_time DESC NULLS LAST,
      order_id NULLS LAST, order_date NULLS LAST, ship_date NULLS LAST, customer_id NULLS LAST,
      product_id NULLS LAST, location_id NULLS LAST, ship_mode NULLS LAST, order_priority NULLS LAST,
      sales NULLS LAST, quantity NULLS LAST, discount NULLS LAST, profit NULLS LAST,
      shipping_cost NULLS LAST, file_name NULLS LAST) AS pick
  FROM order_lines)
WHERE pick = 1
