SELECT region, product_name, CAST(round(rev, 2) AS DOUBLE) AS revenue FROM (
  SELECT region, product_name, rev, row_number() OVER (PARTITION BY region ORDER BY rev DESC, product_name ASC NULLS LAST) AS rn
  FROM (SELECT region, product_name, sum(CAST(sales AS DECIMAL(28,6))) AS rev FROM final_silver GROUP BY region, product_name))
WHERE rn = 1
