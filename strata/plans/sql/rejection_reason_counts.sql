SELECT source, rejection_reason, rows, rows / sum(rows) OVER (PARTITION BY source) AS share
FROM (SELECT CASE WHEN batch IS NULL THEN 'base' ELSE 'daily' END AS source, rejection_reason, count(*) AS rows
      FROM survivors WHERE rejection_reason IS NOT NULL GROUP BY 1, 2)
