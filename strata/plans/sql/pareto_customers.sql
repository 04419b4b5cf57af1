WITH per AS (SELECT customer_id, coalesce(sum(CAST(sales AS DECIMAL(28,6))), 0) AS rev FROM customer_lines GROUP BY customer_id),
ranked AS (SELECT customer_id, rev, row_number() OVER (ORDER BY rev DESC, customer_id) AS rank,
                  sum(rev) OVER (ORDER BY rev DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
                  sum(rev) OVER () AS total
           FROM per)
SELECT rank, customer_id, CAST(round(rev, 2) AS DOUBLE) AS revenue, CAST(run AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share
FROM ranked WHERE CAST(run - rev AS DOUBLE) / CAST(total AS DOUBLE) < 0.8
