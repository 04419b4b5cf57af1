SELECT lower(trim(ship_mode, ' ')) AS ship_mode,
       count(*) FILTER (WHERE lower(trim(order_priority, ' ')) = 'low') AS low,
       count(*) FILTER (WHERE lower(trim(order_priority, ' ')) = 'medium') AS medium,
       count(*) FILTER (WHERE lower(trim(order_priority, ' ')) = 'high') AS high,
       count(*) FILTER (WHERE lower(trim(order_priority, ' ')) = 'critical') AS critical,
       count(*) FILTER (WHERE order_priority IS NULL OR lower(trim(order_priority, ' ')) NOT IN ('low', 'medium', 'high', 'critical')) AS other
FROM final_silver GROUP BY 1
