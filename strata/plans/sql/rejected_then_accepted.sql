SELECT q.row_id, q.rejection_reason AS first_reason, q.file_name AS rejected_in, s.file_name AS accepted_from
FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY file_time NULLS LAST, file_name NULLS LAST) AS rn
      FROM final_quarantine) q
JOIN final_silver s USING (row_id) WHERE q.rn = 1
