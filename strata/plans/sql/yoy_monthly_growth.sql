WITH m AS (SELECT year(order_date) * 12 + month(order_date) - 1 AS k, sum(CAST(sales AS DECIMAL(28,6))) AS rev
           FROM final_silver GROUP BY 1)
SELECT printf('%04d-%02d', a.k // 12, a.k % 12 + 1) AS the_month, CAST(round(a.rev, 2) AS DOUBLE) AS revenue,
       CAST(round(b.rev, 2) AS DOUBLE) AS prior_year_revenue,
       CASE WHEN b.rev <> 0 THEN CAST(a.rev AS DOUBLE) / CAST(b.rev AS DOUBLE) - 1 END AS growth
FROM m a LEFT JOIN m b ON b.k = a.k - 12
