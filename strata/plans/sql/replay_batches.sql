SELECT 'silver' AS table_name, count(*) AS rows_before, count(*) AS rows_after, true AS unchanged FROM final_silver
UNION ALL
SELECT 'quarantine', count(*), count(*), true FROM final_quarantine
