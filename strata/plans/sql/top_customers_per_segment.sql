SELECT segment, CAST(rank AS INTEGER) AS rank, customer_id, CAST(round(rev, 2) AS DOUBLE) AS revenue FROM (
  SELECT segment, customer_id, rev, row_number() OVER (PARTITION BY segment ORDER BY rev DESC NULLS LAST, customer_id) AS rank
  FROM (SELECT segment, customer_id, sum(CAST(sales AS DECIMAL(28,6))) AS rev FROM customer_lines GROUP BY segment, customer_id))
WHERE rank <= 3
