SELECT e.n AS input_rows, e.n - v.n - r.n AS dropped, v.n AS valid, r.n AS rejected
FROM (SELECT count(*) AS n FROM std_lines s
      LEFT JOIN fanout_customers c ON s.customer_id = c.customer_id
      LEFT JOIN fanout_products p ON s.product_id = p.product_id
      LEFT JOIN fanout_locations l ON s.location_id = l.location_id
      WHERE s.batch IS NULL) e,
     (SELECT count(*) AS n FROM base_silver) v,
     (SELECT count(*) AS n FROM base_quarantine) r
