SELECT * EXCLUDE (rejection_reason, batch, pick) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY file_time, file_name) AS pick
  FROM enriched_survivors
  WHERE batch = (SELECT file_name FROM order_line_batches GROUP BY file_name ORDER BY min(file_time), file_name LIMIT 1) AND rejection_reason IS NULL
    AND row_id NOT IN (SELECT row_id FROM base_silver WHERE row_id IS NOT NULL))
WHERE pick = 1
