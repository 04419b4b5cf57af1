SELECT count(*) AS total_rows, count(DISTINCT row_id) AS distinct_keys, count(*) FILTER (WHERE row_id IS NULL) AS null_keys
FROM final_silver
