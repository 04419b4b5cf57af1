SELECT CASE grouping(market, country) WHEN 0 THEN 'country' WHEN 1 THEN 'market' ELSE 'total' END AS level,
       market, country, CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue, count(*) AS lines
FROM final_silver GROUP BY ROLLUP (market, country)
