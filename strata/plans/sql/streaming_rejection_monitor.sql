SELECT file_name, rejection_reason, count(*) AS rows FROM final_quarantine
WHERE file_name IN (SELECT file_name FROM order_line_batches) GROUP BY file_name, rejection_reason
