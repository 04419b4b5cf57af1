SELECT date, revenue, trailing_mean, trailing_std,
       CASE WHEN trailing_std <> 0 THEN (revenue - trailing_mean) / trailing_std END AS z
FROM (SELECT date, CAST(rev AS DOUBLE) AS revenue,
             avg(CAST(rev AS DOUBLE)) OVER w AS trailing_mean, stddev_pop(CAST(rev AS DOUBLE)) OVER w AS trailing_std,
             count(*) OVER w AS n
      FROM daily_filled WINDOW w AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
WHERE n = 28 AND trailing_std <> 0 AND abs((revenue - trailing_mean) / trailing_std) > 3
