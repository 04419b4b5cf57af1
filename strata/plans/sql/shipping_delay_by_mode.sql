SELECT lower(trim(ship_mode, ' ')) AS ship_mode, count(*) AS lines, avg(ship_date - order_date) AS avg_delay,
       CAST(max(ship_date - order_date) AS INTEGER) AS max_delay,
       count(*) FILTER (WHERE ship_date = order_date) / count(*) AS same_day_share
FROM final_silver GROUP BY 1
