SELECT category, sub_category, CAST(round(s, 2) AS DOUBLE) AS revenue, CAST(round(p, 2) AS DOUBLE) AS profit,
       CASE WHEN s <> 0 THEN CAST(p AS DOUBLE) / CAST(s AS DOUBLE) END AS margin
FROM (SELECT category, sub_category, sum(CAST(sales AS DECIMAL(28,6))) AS s, sum(CAST(profit AS DECIMAL(28,6))) AS p
      FROM final_silver GROUP BY category, sub_category)
