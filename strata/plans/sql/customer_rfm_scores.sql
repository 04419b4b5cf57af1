WITH rfm AS (SELECT customer_id, max(order_date) AS last_order_date,
       CAST((SELECT max(order_date) FROM final_silver) - max(order_date) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE) AS monetary
FROM customer_lines GROUP BY customer_id)
SELECT customer_id, r_score, f_score, m_score, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM (SELECT customer_id,
             CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
             CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
             CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
      FROM rfm)
