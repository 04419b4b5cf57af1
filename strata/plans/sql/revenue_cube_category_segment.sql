SELECT category, segment, grouping(category) = 1 AS all_categories, grouping(segment) = 1 AS all_segments,
       CAST(round(sum(CAST(sales AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue
FROM final_silver GROUP BY CUBE (category, segment)
