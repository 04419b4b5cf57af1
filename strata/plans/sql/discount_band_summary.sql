SELECT discount, count(*) AS lines, CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue,
       CAST(round(sum(CAST(profit AS DECIMAL(28,6))), 2) AS DOUBLE) AS profit, count(*) FILTER (WHERE profit < 0) AS loss_lines
FROM final_silver GROUP BY discount
