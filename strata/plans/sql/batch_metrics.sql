SELECT s.file_name, s.file_time, r.rows_in, s.survivors, s.valid, s.invalid,
       coalesce(i.inserted, 0) AS inserted,
       (SELECT count(*) FROM base_silver) + sum(coalesce(i.inserted, 0)) OVER (ORDER BY s.file_time, s.file_name
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS silver_total
FROM (SELECT file_name, min(file_time) AS file_time, count(*) AS survivors,
             count(*) FILTER (WHERE rejection_reason IS NULL) AS valid,
             count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS invalid
      FROM survivors WHERE batch IS NOT NULL GROUP BY file_name) s
JOIN (SELECT file_name, count(*) AS rows_in FROM order_line_batches GROUP BY file_name) r USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS inserted FROM final_silver GROUP BY file_name) i USING (file_name)
