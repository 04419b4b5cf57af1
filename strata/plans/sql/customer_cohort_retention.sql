WITH firsts AS (SELECT customer_id, min(order_date) AS first_day FROM customer_lines GROUP BY customer_id),
act AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM customer_lines),
tagged AS (SELECT a.customer_id, strftime(f.first_day, '%Y-%m') AS cohort,
                  CAST(a.m - (year(f.first_day) * 12 + month(f.first_day) - 1) AS INTEGER) AS months_since
           FROM act a JOIN firsts f USING (customer_id)),
sizes AS (SELECT strftime(first_day, '%Y-%m') AS cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort, months_since, count(*) AS active, cohort_size, count(*) / cohort_size AS retention
FROM tagged JOIN sizes USING (cohort) GROUP BY cohort, months_since, cohort_size
