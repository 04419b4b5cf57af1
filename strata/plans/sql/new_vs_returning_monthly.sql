WITH firsts AS (SELECT customer_id, strftime(min(order_date), '%Y-%m') AS first_month FROM customer_lines GROUP BY customer_id),
per AS (SELECT customer_id, strftime(order_date, '%Y-%m') AS the_month, sum(CAST(sales AS DECIMAL(28,6))) AS rev
        FROM customer_lines GROUP BY 1, 2)
SELECT the_month,
       count(*) FILTER (WHERE the_month = first_month) AS new_customers,
       count(*) FILTER (WHERE the_month <> first_month) AS returning_customers,
       CAST(round(coalesce(sum(rev) FILTER (WHERE the_month = first_month), 0), 2) AS DOUBLE) AS new_revenue,
       CAST(round(coalesce(sum(rev) FILTER (WHERE the_month <> first_month), 0), 2) AS DOUBLE) AS returning_revenue
FROM per JOIN firsts USING (customer_id) GROUP BY the_month
