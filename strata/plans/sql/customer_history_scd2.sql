WITH ev AS (
  SELECT customer_id, trim(customer_name, ' ') AS customer_name, CASE WHEN segment IS NOT NULL THEN array_to_string(list_transform(string_split(lower(trim(segment, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS segment, created_at AS ev_time FROM customer_accounts
  UNION ALL
  SELECT customer_id, trim(customer_name, ' '), CASE WHEN segment IS NOT NULL THEN array_to_string(list_transform(string_split(lower(trim(segment, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END, changed_at FROM account_updates),
one AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, ev_time ORDER BY customer_name NULLS LAST, segment NULLS LAST) AS rn
  FROM ev WHERE customer_id IS NOT NULL) WHERE rn = 1),
flagged AS (SELECT *, row_number() OVER w = 1
                      OR customer_name IS DISTINCT FROM lag(customer_name) OVER w
                      OR segment IS DISTINCT FROM lag(segment) OVER w AS keep
            FROM one WINDOW w AS (PARTITION BY customer_id ORDER BY ev_time NULLS LAST))
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_name, segment, ev_time AS valid_from,
       lead(ev_time) OVER w AS valid_to, lead(ev_time) OVER w IS NULL AS is_current
FROM flagged WHERE keep WINDOW w AS (PARTITION BY customer_id ORDER BY ev_time NULLS LAST)
