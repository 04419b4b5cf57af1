SELECT market, CAST(round(rev, 2) AS DOUBLE) AS revenue, CAST(rev AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) AS share
FROM (SELECT market, sum(CAST(sales AS DECIMAL(28,6))) AS rev FROM final_silver GROUP BY market)
