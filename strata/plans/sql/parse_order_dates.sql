SELECT date_text, CASE WHEN regexp_full_match(date_text, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(date_text, '%d-%m-%Y') AS DATE) END AS parsed, count(*) AS occurrences
FROM (SELECT order_date AS date_text FROM all_lines UNION ALL SELECT ship_date FROM all_lines)
WHERE date_text IS NOT NULL GROUP BY date_text
