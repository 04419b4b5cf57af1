-- Silver and quarantine from the raw tables, for DuckDB: the layer tables as
-- common table expressions that each report query selects from.
-- std_lines: both fact tables with dates parsed (strict dd-MM-yyyy) and ship_mode trimmed;
-- batch is NULL for the base extract and the file name for a daily file.
std_lines AS (
  SELECT row_id, order_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) END AS order_date,
         CASE WHEN regexp_full_match(ship_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(ship_date, '%d-%m-%Y') AS DATE) END AS ship_date,
         customer_id, product_id, location_id, trim(ship_mode, ' ') AS ship_mode, order_priority,
         sales, quantity, discount, profit, shipping_cost, file_name, file_time, batch
  FROM (SELECT *, CAST(NULL AS VARCHAR) AS batch FROM order_lines
        UNION ALL
        SELECT *, file_name AS batch FROM order_line_batches)
),
survivors AS (
  SELECT * EXCLUDE (pick),
         CASE WHEN sales IS NULL THEN 'sales is null'
              WHEN quantity IS NULL THEN 'quantity is null'
              WHEN sales < 0 THEN 'sales < 0'
              WHEN quantity <= 0 THEN 'quantity <= 0'
              WHEN ship_date < order_date THEN 'ship_date < order_date'
              WHEN ship_date IS NULL OR order_date IS NULL THEN 'unknown'
         END AS rejection_reason
  FROM (SELECT *, row_number() OVER (
                    PARTITION BY batch, row_id
                    ORDER BY file_time DESC NULLS LAST, order_id NULLS LAST, order_date NULLS LAST,
                             ship_date NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST,
                             location_id NULLS LAST, ship_mode NULLS LAST, order_priority NULLS LAST,
                             sales NULLS LAST, quantity NULLS LAST, discount NULLS LAST, profit NULLS LAST,
                             shipping_cost NULLS LAST, file_name NULLS LAST) AS pick
        FROM std_lines)
  WHERE pick = 1
),
-- Dimensions standardised, then reduced to their smallest row per key.
dim_customers AS (
  SELECT customer_id, customer_name, segment FROM (
    SELECT customer_id, customer_name, segment,
           row_number() OVER (PARTITION BY customer_id ORDER BY customer_name NULLS LAST, segment NULLS LAST) AS pick
    FROM (SELECT customer_id, customer_name,
                 CASE WHEN segment IS NOT NULL THEN array_to_string(list_transform(
                      string_split(lower(trim(segment, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS segment
          FROM customer_accounts WHERE customer_id IS NOT NULL))
  WHERE pick = 1
),
dim_products AS (
  SELECT product_id, category, sub_category, product_name FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY category NULLS LAST, sub_category NULLS LAST, product_name NULLS LAST) AS pick
    FROM (SELECT product_id, trim(category, ' ') AS category, sub_category,
                 trim(product_name, ' ') AS product_name
          FROM product_catalog WHERE product_id IS NOT NULL))
  WHERE pick = 1
),
dim_locations AS (
  SELECT location_id, city, state, country, market, region FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id
                                 ORDER BY city NULLS LAST, state NULLS LAST, country NULLS LAST,
                                          market NULLS LAST, region NULLS LAST) AS pick
    FROM (SELECT location_id, city, state, country, market,
                 CASE WHEN region IS NOT NULL THEN array_to_string(list_transform(
                      string_split(lower(trim(region, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS region
          FROM store_locations WHERE location_id IS NOT NULL))
  WHERE pick = 1
),
enriched_survivors AS (
  SELECT s.row_id, s.order_id, s.order_date, s.ship_date, s.customer_id, s.product_id, s.location_id,
         s.ship_mode, s.order_priority, s.sales, s.quantity, s.discount, s.profit, s.shipping_cost,
         s.file_name, s.file_time, c.customer_name, c.segment, p.category, p.sub_category,
         p.product_name, l.city, l.state, l.country, l.market, l.region,
         s.rejection_reason, s.batch
  FROM survivors s
  LEFT JOIN dim_customers c ON s.customer_id = c.customer_id
  LEFT JOIN dim_products p ON s.product_id = p.product_id
  LEFT JOIN dim_locations l ON s.location_id = l.location_id
),
base_silver AS (
  SELECT * EXCLUDE (rejection_reason, batch) FROM enriched_survivors
  WHERE batch IS NULL AND rejection_reason IS NULL
),
base_quarantine AS (
  SELECT * EXCLUDE (batch) FROM enriched_survivors
  WHERE batch IS NULL AND rejection_reason IS NOT NULL
),
final_silver AS (
  SELECT * EXCLUDE (rejection_reason, batch, pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id
                                 ORDER BY batch IS NOT NULL, file_time NULLS LAST, file_name NULLS LAST) AS pick
    FROM enriched_survivors WHERE rejection_reason IS NULL)
  WHERE pick = 1
),
final_quarantine AS (
  SELECT * EXCLUDE (batch) FROM enriched_survivors WHERE rejection_reason IS NOT NULL
)
,
-- Helpers shared by several reports.
all_lines AS (
  SELECT * FROM order_lines UNION ALL SELECT * FROM order_line_batches
),
fanout_customers AS (
  SELECT customer_id, customer_name,
         CASE WHEN segment IS NOT NULL THEN array_to_string(list_transform(
              string_split(lower(trim(segment, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS segment
  FROM customer_accounts
),
fanout_products AS (
  SELECT product_id, trim(category, ' ') AS category, sub_category, trim(product_name, ' ') AS product_name
  FROM product_catalog
),
fanout_locations AS (
  SELECT location_id, city, state, country, market,
         CASE WHEN region IS NOT NULL THEN array_to_string(list_transform(
              string_split(lower(trim(region, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS region
  FROM store_locations
),
daily_exact AS (
  SELECT order_date AS date, sum(CAST(sales AS DECIMAL(28,6))) AS rev, count(*) AS lines
  FROM final_silver GROUP BY order_date
),
daily_filled AS (
  SELECT CAST(d.date AS DATE) AS date, coalesce(x.rev, 0) AS rev, coalesce(x.lines, 0) AS lines
  FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS date FROM daily_exact) d
  LEFT JOIN daily_exact x ON CAST(d.date AS DATE) = x.date
),
customer_lines AS (
  SELECT * FROM final_silver WHERE customer_id IS NOT NULL
)
