SELECT date, CAST(round(rev, 2) AS DOUBLE) AS revenue, lines FROM daily_filled
