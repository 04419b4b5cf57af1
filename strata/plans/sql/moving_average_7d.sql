SELECT date, CAST(avg(rev) OVER w AS DOUBLE) AS avg_7d, CAST(count(*) OVER w AS INTEGER) AS days_in_window
FROM daily_filled WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
